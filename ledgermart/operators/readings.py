"""Pool reserve readings, obtained by calling pool contracts through the executor service."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    lead,
    lit,
    min_by,
    sequence,
    struct,
    timestamp_seconds,
    to_json,
    when,
)

from ledgermart.constants import EXECUTOR, ROUTER_PLATFORM, VAULT_PLATFORM
from ledgermart.functions.payloads import (
    get_json_integer,
    get_json_array,
    get_json_string,
)
from ledgermart.functions.times import utc_date
from ledgermart.relational.frames import explode_variants
from ledgermart.relational.joins import bloom_filter, skew_join, with_membership
from ledgermart.sources.answers import parse_response_fields, filter_valid_responses
from ledgermart.sources.registry import get_registry_entries, get_swap_pools

# Token name prefix that identifies the router platform's pools.
POOL_TOKEN_PREFIX = "LP Token for"

READING_KEY = ["platform", "address", "last_update_time"]
READING_FIELDS = ("jetton_a", "jetton_b", "balance_a", "balance_b")


@dataclass(frozen=True)
class PoolGetter:
    """A pool contract getter, with its return types and the result index of each reading field."""

    name: str
    platform: str
    returns: tuple[str, ...]
    positions: Mapping[str, int]

    def read(self, field: str) -> Column | None:
        """Extract `field` from the response, or return None if this getter does not provide it."""
        if field not in self.positions:
            return None
        path = f"$.result[{self.positions[field]}]"
        if self.returns[self.positions[field]] == "int":
            return get_json_integer("document", "body", path)
        return get_json_string("document", path)


# Getters exposed by the pool contracts. A platform's getters combine into one complete reading.
POOL_GETTERS = (
    PoolGetter(
        "get_pool_data",
        ROUTER_PLATFORM,
        (
            "int",
            "int",
            "address",
            "address",
            "int",
            "int",
            "int",
            "address",
            "int",
            "int",
        ),
        {"balance_a": 0, "balance_b": 1, "jetton_a": 2, "jetton_b": 3},
    ),
    PoolGetter(
        "get_token_roots",
        VAULT_PLATFORM,
        ("address", "address", "address"),
        {"jetton_a": 0, "jetton_b": 1},
    ),
    PoolGetter(
        "get_balances",
        VAULT_PLATFORM,
        ("int", "int", "int"),
        {"balance_a": 1, "balance_b": 2},
    ),
)


def state_requests(
    account_states: DataFrame, masters: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return the latest states of the pools to query, keeping ties and dropping states without code.

    The latest states are selected on a narrow projection; code and data are fetched only for those.
    """
    admins = get_registry_entries(registry, "lp_admin").select(
        col("address").alias("admin_address")
    )
    router_pools = (
        masters.filter(col("name").startswith(POOL_TOKEN_PREFIX))
        .join(admins, "admin_address", "left_semi")
        .select(lit(ROUTER_PLATFORM).alias("platform"), "address")
    )
    vault_pools = (
        get_swap_pools(registry)
        .filter((col("platform") == VAULT_PLATFORM) & (col("type") == "in"))
        .select("platform", "address")
    )
    pools = router_pools.union(vault_pools)
    states = bloom_filter(account_states, pools, ["address"])
    latest_state_keys = (
        skew_join(states, pools.distinct(), ["address"])
        .groupBy("platform", "address")
        .agg(F.max("last_tx_lt").alias("last_tx_lt"))
    )
    return (
        states.filter(col("code").isNotNull())
        .join(latest_state_keys, ["address", "last_tx_lt"])
        .select("platform", "address", "state_id", "check_time", "code", "data")
    )


def build_contract_calls(requests: DataFrame) -> DataFrame:
    """Build one executor input row (state_id, request, payload) per state and platform getter."""
    getters = explode_variants(
        *(
            {
                "offered_by": lit(getter.platform),
                "method": lit(getter.name),
                "expected": lit(list(getter.returns)),
            }
            for getter in POOL_GETTERS
        )
    )
    payload = to_json(struct("code", "data", "method", "expected", "address"))
    return (
        requests.select("*", getters)
        .filter(col("offered_by") == col("platform"))
        .select("state_id", col("method").alias("request"), payload.alias("payload"))
    )


def read_executor_answers(responses: DataFrame) -> DataFrame:
    """Parse executor responses into reading fields, recording validation failures in `problem`."""

    def extract_field(field: str) -> Column:
        return _map_by_getter(lambda getter: getter.read(field))

    length = array_size(get_json_array("document", "$.result"))
    expected_length = _map_by_getter(lambda getter: len(getter.returns))
    parsed_field_count = sum(
        col(field).isNotNull().cast("int") for field in READING_FIELDS
    )
    return parse_response_fields(
        responses,
        EXECUTOR,
        {"length": length, **{field: extract_field(field) for field in READING_FIELDS}},
        unknown_method=expected_length.isNull(),
        wrong_length=~col("length").eqNullSafe(expected_length),
        wrong_type=parsed_field_count
        < _map_by_getter(lambda getter: len(getter.positions)),
    )


def get_partial_readings(
    parsed_responses: DataFrame, account_states: DataFrame
) -> DataFrame:
    """Inner-join valid responses to their account states and add the `READING_KEY` columns."""
    states = account_states.select(
        "state_id", "address", timestamp_seconds("check_time").alias("last_update_time")
    )
    platform = _map_by_getter(lambda getter: getter.platform)
    return (
        filter_valid_responses(parsed_responses)
        .select("state_id", "response_id", platform.alias("platform"), *READING_FIELDS)
        .join(states, "state_id")
    )


def pool_readings(parts: DataFrame) -> DataFrame:
    """Merge parts into one complete reading per pool and state time, using first non-null values."""

    def first_non_null(field: str) -> Column:
        return min_by(field, when(col(field).isNotNull(), col("response_id"))).alias(
            field
        )

    return (
        parts.groupBy(*READING_KEY).agg(*map(first_non_null, READING_FIELDS)).dropna()
    )


def reset_pool_check_times(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """Clear `last_check_time` on pool accounts so that the indexer fetches them again."""
    flagged_accounts = with_membership(
        accounts, "address", requests.select("address"), "is_pool"
    )
    return flagged_accounts.select(
        "address",
        when(~col("is_pool"), col("last_check_time")).alias("last_check_time"),
        (col("is_pool") & col("last_check_time").isNotNull()).alias("changed"),
    )


def compute_daily_reserves(readings: DataFrame, last_date: date) -> DataFrame:
    """Compute each pool's daily closing reserves through `last_date`, forward-filling gaps."""
    pool_key = ["platform", "address"]
    daily_readings = (
        readings.groupBy(*pool_key, utc_date("last_update_time").alias("read_on"))
        .agg(
            F.max(struct("last_update_time", "balance_a", "balance_b")).alias(
                "closing"
            ),
            count("*").alias("readings"),
        )
        .filter(col("read_on") <= lit(last_date))
    )
    next_reading_date = lead("read_on").over(
        Window.partitionBy(*pool_key).orderBy("read_on")
    )
    has_reading = col("reserve_date") == col("read_on")
    return (
        daily_readings.withColumn(
            "until", coalesce(date_sub(next_reading_date, 1), lit(last_date))
        )
        .withColumn("reserve_date", explode(sequence("read_on", "until")))
        .select(
            *pool_key,
            "reserve_date",
            "closing.*",
            when(has_reading, col("readings")).otherwise(0).alias("readings"),
        )
    )


def _map_by_getter(value: Callable[[PoolGetter], Any]) -> Column:
    """Map the `request` column to `value(getter)`, or to null for an unknown getter."""
    return coalesce(
        *(when(col("request") == getter.name, value(getter)) for getter in POOL_GETTERS)
    )
