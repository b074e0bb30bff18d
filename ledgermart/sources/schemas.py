"""The declared schemas of the input tables."""

from pyspark.sql.types import DataType, DecimalType, StructType

INPUT_SCHEMAS = {
    "chain_messages": """
        msg_id bigint, source string, destination string, op bigint, value bigint,
        created_lt bigint, in_tx_id bigint, out_tx_id bigint, parse_pending boolean""",
    "chain_transactions": """
        tx_id bigint, utime bigint, lt bigint, fee bigint,
        action_result_code int, compute_exit_code int""",
    "account_state": """
        state_id bigint, address string, check_time bigint, last_tx_lt bigint, balance bigint,
        code_hash string, code string, data string""",
    "chain_accounts": "address string, last_check_time timestamp",
    "jetton_operations": """
        msg_id bigint, kind string, originated_msg_id bigint, query_id bigint, created_lt bigint,
        utime bigint, successful boolean, wallet string, source_owner string,
        destination_owner string, amount decimal(38,0), sub_op bigint, parsed_at timestamp""",
    "jetton_wallets": """
        state_id bigint, address string, owner string, jetton_master string,
        balance decimal(38,0)""",
    "jetton_master": """
        state_id bigint, address string, symbol string, decimals int, name string,
        admin_address string, image string, image_data string""",
    "nft_contracts": """
        state_id bigint, kind string, address string, owner string, collection string,
        price decimal(38,0)""",
    "nft_transfers": """
        msg_id bigint, nft_item string, current_owner string, new_owner string,
        created_lt bigint, utime bigint, successful boolean, parsed_at timestamp""",
    "market_registry": """
        entry_id bigint, kind string, platform string, address string, type string,
        sub_op bigint, pair_name string, symbol string, token_position int,
        price_multiplier double""",
    "http_responses": """
        response_id bigint, source string, fetch_time timestamp, request string,
        state_id bigint, body string""",
    "earlier_builds": """
        row_id bigint, mart string, build_time timestamp, address string, platform string,
        symbol string, price double, market_volume_ton decimal(38,0), active_owners_24 bigint,
        total_holders bigint, symbol_a string, symbol_b string, tvl_ton decimal(38,0)""",
}

# Tables required by every run. Staging tables hold rows waiting to be loaded into one of these.
REQUIRED_TABLES = tuple(INPUT_SCHEMAS)
STAGING_TABLES = {
    "chain_messages": "staged_messages",
    "nft_transfers": "staged_nft_transfers",
    "market_registry": "staged_registry",
}
INPUT_SCHEMAS |= {
    staging: INPUT_SCHEMAS[target] for target, staging in STAGING_TABLES.items()
}

# Stored types that the Parquet reader losslessly converts to each declared type.
_COMPATIBLE_TYPES = {
    "int": {"tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"float"},
    "timestamp": {"timestamp_ntz"},
}


class SchemaMismatchError(ValueError):
    """Raised when a declared input column is missing or has an incompatible type."""


def find_schema_errors(expected: StructType, actual: StructType) -> list[str]:
    """Return an error for each missing or incompatible column. Extra columns are ignored."""
    actual_types = {field.name: field.dataType for field in actual}
    errors = []
    for field in expected:
        actual_type = actual_types.get(field.name)
        if actual_type is None:
            errors.append(f"{field.name} is missing")
        elif not _is_compatible_type(actual_type, field.dataType):
            expected_type = field.dataType.simpleString()
            errors.append(
                f"{field.name} is {actual_type.simpleString()}, not {expected_type}"
            )
    return errors


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    if isinstance(actual, DecimalType) and isinstance(expected, DecimalType):
        return actual.scale == expected.scale and actual.precision <= expected.precision
    compatible_types = _COMPATIBLE_TYPES.get(expected.simpleString(), ())
    return actual == expected or actual.simpleString() in compatible_types
