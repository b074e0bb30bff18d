"""Output table definitions."""

from ledgermart.constants import EXCHANGES, EXECUTOR
from ledgermart.sinks.table import TableSpec
from ledgermart.sources.schemas import INPUT_SCHEMAS

SWAP_SCHEMA = """
    msg_id bigint, originated_msg_id bigint, platform string, swap_time timestamp,
    swap_src_owner string, swap_src_token string, swap_src_amount decimal(38,0),
    swap_dst_owner string, swap_dst_token string, swap_dst_amount decimal(38,0)"""

QUOTE_SCHEMA = """
    check_time timestamp, pair_name string, address string, symbol string, price double,
    market_volume_ton_24 decimal(38,0)"""

UNUSABLE_SCHEMA = """
    response_id bigint, source string, fetch_time timestamp, request string, problem string"""

# Full-refresh tables, overwritten on every run.

DEX_SWAPS = TableSpec("dex_swaps", SWAP_SCHEMA, key=("msg_id",), dated_by="swap_time")

JETTON_BALANCES = TableSpec(
    "jetton_balances",
    """wallet_address string, owner string, jetton_master string, balance decimal(38,0),
    balance_newest decimal(38,0)""",
    key=("wallet_address",),
)

DEX_POOL_BALANCES = TableSpec(
    "dex_pool_balances",
    """address string, platform string, type string, jetton_a string, jetton_b string,
    balance_a decimal(38,0), balance_b decimal(38,0)""",
    key=("address",),
)

NFT_OWNERS = TableSpec(
    "nft_owners",
    "address string, collection string, owner string, price decimal(38,0)",
    key=("address",),
)

NFT_DEALS = TableSpec(
    "nft_deals",
    """msg_id bigint, sale_address string, address string, deal_time timestamp, seller string,
    buyer string, price decimal(38,0)""",
    key=("msg_id",),
)

CHAIN_ACCOUNTS = TableSpec(
    "chain_accounts", INPUT_SCHEMAS["chain_accounts"], key=("address",)
)

UNKNOWN_PAIRS = TableSpec(
    "unknown_pair_alerts",
    "pair_name string, first_seen timestamp, last_seen timestamp, polls bigint",
    key=("pair_name",),
)

BROKEN_REFERENCES = TableSpec(
    "broken_references",
    "link string, broken_value string, rows bigint",
    key=("link", "broken_value"),
)

KEY_CONFLICTS = TableSpec(
    "key_conflict_report",
    """mart string, conflict_key string, version_no bigint, versions bigint,
    differing_columns array<string>, differing_values array<string>""",
    key=("mart", "conflict_key", "version_no"),
)

# History tables, with one snapshot appended per run.

TOP_JETTONS_HISTORY = TableSpec(
    "top_jettons_history",
    """build_time timestamp, address string, creation_time timestamp, symbol string, price double,
    market_volume_ton decimal(38,0), market_volume_rank bigint, active_owners_24 bigint,
    total_holders bigint""",
    key=("build_time", "address"),
    dated_by="build_time",
)

PLATFORM_VOLUME_HISTORY = TableSpec(
    "platform_volume_history",
    "build_time timestamp, venue string, platform string, market_volume_ton decimal(38,0)",
    key=("build_time", "venue", "platform"),
    dated_by="build_time",
)

TVL_HISTORY = TableSpec(
    "tvl_history",
    """build_time timestamp, platform string, address string, jetton_a string, jetton_b string,
    tvl_ton decimal(38,0)""",
    key=("build_time", "address"),
    dated_by="build_time",
)

# Incremental tables, appended to as new input arrives.

EXCHANGE_QUOTES = {
    exchange: TableSpec(
        f"{exchange}_quotes",
        QUOTE_SCHEMA,
        key=("check_time", "pair_name"),
        dated_by="check_time",
    )
    for exchange in EXCHANGES
}

INVALID_RESPONSES = {
    source: TableSpec(
        f"{source}_unusable_answers", UNUSABLE_SCHEMA, key=("response_id", "problem")
    )
    for source in (*EXCHANGES, EXECUTOR)
}

UNKNOWN_PAIR_SIGHTINGS = TableSpec(
    "unknown_pair_sightings",
    "fetch_time timestamp, pair_name string, details string",
    key=("fetch_time", "pair_name"),
)

EXECUTOR_RESPONSES = TableSpec(
    "executor_answers",
    INPUT_SCHEMAS["http_responses"],
    key=("response_id",),
    dated_by="fetch_time",
)

POOL_READINGS = TableSpec(
    "pool_readings",
    """platform string, address string, last_update_time timestamp, jetton_a string,
    jetton_b string, balance_a decimal(38,0), balance_b decimal(38,0)""",
    key=("platform", "address", "last_update_time"),
    dated_by="last_update_time",
)

JETTON_OPERATIONS = TableSpec(
    "jetton_operations",
    INPUT_SCHEMAS["jetton_operations"],
    key=("msg_id",),
    dated_by="utime",
)

IMAGE_CACHE = TableSpec(
    "image_cache",
    "cache_key string, address string, media_type string, content binary",
    key=("cache_key",),
)

ALERT_OUTBOX = TableSpec(
    "alert_outbox",
    """alert_time timestamp, kind string, subject string, message string, details string,
    is_repeat boolean""",
    key=("alert_time", "kind", "subject"),
    dated_by="alert_time",
)

# Tables where each run overwrites a date range.

MARKET_HISTORY = TableSpec(
    "market_history",
    """as_of timestamp, token string, price_raw double, trades_used bigint,
    direct_volume_ton decimal(38,0)""",
    key=("as_of", "token"),
    dated_by="as_of",
)

OWNER_SKETCHES = TableSpec(
    "owner_sketches",
    "token string, day_start timestamp, sketch binary",
    key=("token", "day_start"),
    dated_by="day_start",
)
