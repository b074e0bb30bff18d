"""Parse exchange API responses into quotes: a token's price and 24-hour volume in TON."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    bround,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    isnull,
    lit,
    posexplode,
    struct,
    timestamp_seconds,
    to_json,
    transform,
    try_divide,
    unix_seconds,
    when,
)

from ledgermart.constants import (
    CROSS_EXCHANGE,
    EXCHANGES,
    PAIRS_EXCHANGE,
    SPOT_EXCHANGE,
    TOP_MART,
)
from ledgermart.functions.amounts import AMOUNT
from ledgermart.functions.payloads import (
    get_json_decimal,
    is_json_true,
    get_json_array,
    get_json_number,
    get_json_string,
)
from ledgermart.functions.times import DAY, HOUR, to_seconds
from ledgermart.relational.frames import union_all
from ledgermart.relational.joins import skew_join
from ledgermart.relational.keys import first_per_key
from ledgermart.relational.running import as_of_join
from ledgermart.sinks.scratch import materialize_measuring
from ledgermart.sources.answers import (
    RESPONSE_METADATA_COLUMNS,
    parse_response_fields,
    report_invalid_responses,
    filter_valid_responses,
)
from ledgermart.sources.registry import get_registry_entries, get_listed_pairs

# The cross exchange's symbol for the TON/USD rate.
COIN_PAIR = "TONUSDT"

# JSON paths to ticker price and volume for the exchanges that quote in USD.
_TICKER_PATHS = {
    CROSS_EXCHANGE: {"price": "$.lastPrice", "volume": "$.quoteVolume"},
    SPOT_EXCHANGE: {"price": "$[0].last", "volume": "$[0].quote_volume"},
}

_POLL_PAIR_KEY = ["fetch_time", "pair_name"]
_METRIC_COLUMNS = ["price", "volume"]


def read_answers(responses: DataFrame, exchange: str) -> DataFrame:
    """Parse one exchange's responses, recording any validation error in `problem`."""
    if exchange == PAIRS_EXCHANGE:
        pairs = transform(get_json_array("document", "$.data"), _parse_pair)
        return parse_response_fields(
            responses,
            exchange,
            {"ok": is_json_true("document", "$.success"), "pairs": pairs},
            refused=~col("ok"),
            no_pair_list=isnull("pairs"),
        )
    is_coin_rate = (col("source") == CROSS_EXCHANGE) & (col("request") == COIN_PAIR)
    return parse_response_fields(
        responses,
        exchange,
        {
            name: get_json_decimal("document", path)
            for name, path in _TICKER_PATHS[exchange].items()
        },
        no_price=isnull("price"),
        no_volume=isnull("volume") & ~is_coin_rate,
    )


def exchange_quotes(
    exchange: str,
    responses: DataFrame,
    registry: DataFrame,
    builds: DataFrame | None = None,
) -> DataFrame:
    """Return one quote per poll and listed pair from responses parsed by `read_answers`.

    `builds` is required only for the spot exchange, which uses it to look up the USD rate.
    """
    listings = get_listed_pairs(registry, exchange)
    if exchange == PAIRS_EXCHANGE:
        quotes = _extract_pair_list_quotes(responses, listings)
    elif exchange == CROSS_EXCHANGE:
        quotes = _convert_via_coin_quote(responses, listings)
    else:
        quotes = _convert_via_usd_token(
            responses, listings, _get_usd_token_prices(builds, registry)
        )
    return quotes.select(
        col("fetch_time").alias("check_time"),
        "pair_name",
        "address",
        "symbol",
        "price",
        bround("volume").try_cast(AMOUNT).alias("market_volume_ton_24"),
    )


def parse_quotes(
    responses: DataFrame,
    registry: DataFrame,
    builds: DataFrame,
    exchanges: Iterable[str] = EXCHANGES,
) -> DataFrame:
    """Parse and union the given exchanges' quotes, with the exchange name in `platform`."""
    return union_all(
        exchange_quotes(
            exchange, read_answers(responses, exchange), registry, builds
        ).select(lit(exchange).alias("platform"), "*")
        for exchange in exchanges
    )


def latest_quotes(quotes: DataFrame) -> DataFrame:
    """Return the quotes from each exchange's latest poll that produced any."""
    latest_check_times = quotes.groupBy("platform").agg(
        F.max("check_time").alias("check_time")
    )
    return quotes.join(
        broadcast(latest_check_times), ["platform", "check_time"], "left_semi"
    )


def parse_latest_quotes(
    responses: DataFrame, registry: DataFrame, builds: DataFrame
) -> DataFrame:
    """Compute `latest_quotes(parse_quotes(...))`, parsing older responses only when needed.

    Starts with each exchange's last hour of polls and widens the lookback only for exchanges
    that have no quotes yet.
    """
    by_exchange = responses.filter(col("source").isin(*EXCHANGES)).groupBy("source")
    pending = dict(by_exchange.agg(unix_seconds(F.max("fetch_time"))).collect())
    quote_dfs = []
    for lookback in (HOUR, 7 * DAY, None):
        response_filter = lit(False)
        for exchange, latest_ts in pending.items():
            exchange_filter = col("source") == exchange
            if lookback:
                start = timestamp_seconds(lit(latest_ts - to_seconds(lookback)))
                exchange_filter &= col("fetch_time") >= start
            response_filter |= exchange_filter
        quotes = parse_quotes(
            responses.filter(response_filter), registry, builds, pending or EXCHANGES
        )
        quotes, resolved = materialize_measuring(quotes, collect_set("platform"))
        quote_dfs.append(quotes)
        pending = {
            name: latest_ts
            for name, latest_ts in pending.items()
            if name not in resolved
        }
        if not pending:
            break
    return latest_quotes(union_all(quote_dfs))


def build_error_report(
    exchange: str, responses: DataFrame, registry: DataFrame
) -> DataFrame:
    """Report an exchange's invalid responses and listed pairs with no valid price or volume."""
    if exchange != PAIRS_EXCHANGE:
        return report_invalid_responses(responses)
    metrics = _compute_pair_metrics(responses, get_listed_pairs(registry, exchange))
    incomplete = metrics.filter(isnull("price") | isnull("volume")).select(
        *RESPONSE_METADATA_COLUMNS,
        concat(lit("no_figures: "), "pair_name").alias("problem"),
    )
    return report_invalid_responses(union_all([responses, incomplete]))


def find_unknown_pair_sightings(responses: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the first entry per poll for each pair missing from the registry.

    Output columns: `fetch_time`, `pair_name`, `details`.
    """
    order_by = ["response_id", "position"]
    entries = (
        _explode_pair_entries(responses)
        .select(*_POLL_PAIR_KEY, *order_by, "details")
        .dropna()
    )
    return first_per_key(
        _filter_unlisted_pairs(entries, registry), _POLL_PAIR_KEY, order_by
    ).drop(*order_by)


def unknown_pairs(sightings: DataFrame, registry: DataFrame) -> DataFrame:
    """Return first and last seen times and poll counts for pairs still not in the registry."""
    return (
        _filter_unlisted_pairs(sightings, registry)
        .groupBy("pair_name")
        .agg(
            F.min("fetch_time").alias("first_seen"),
            F.max("fetch_time").alias("last_seen"),
            count("*").alias("polls"),
        )
    )


def unknown_pair_messages(sightings: DataFrame, pair_summary: DataFrame) -> DataFrame:
    """Build an outbox message for each occurrence of a pair returned by `unknown_pairs`.

    Occurrences after a pair's first are flagged with `is_repeat`.
    """
    return sightings.join(pair_summary, "pair_name").select(
        col("fetch_time").alias("alert_time"),
        lit("pair").alias("kind"),
        col("pair_name").alias("subject"),
        concat(lit(f"New pair on {PAIRS_EXCHANGE}: "), "pair_name").alias("message"),
        "details",
        (col("fetch_time") > col("first_seen")).alias("is_repeat"),
    )


def _filter_unlisted_pairs(df: DataFrame, registry: DataFrame) -> DataFrame:
    listings = get_registry_entries(registry, "cex_pair").filter(
        col("platform") == PAIRS_EXCHANGE
    )
    return df.join(listings, "pair_name", "left_anti")


def _parse_pair(entry: Column) -> Column:
    return struct(
        get_json_string(entry, "$.name").alias("pair_name"),
        (
            (
                get_json_number(entry, "$.buyPrice")
                + get_json_number(entry, "$.sellPrice")
            )
            / 2
        ).alias("middle"),
        get_json_number(entry, "$.quoteVolume24h").alias("second_asset_volume"),
        get_json_number(entry, "$.mainVolume24h").alias("first_asset_volume"),
        to_json(entry).alias("details"),
    )


def _explode_pair_entries(responses: DataFrame) -> DataFrame:
    exploded = filter_valid_responses(responses).select(
        *RESPONSE_METADATA_COLUMNS, posexplode("pairs").alias("position", "entry")
    )
    return exploded.select(*RESPONSE_METADATA_COLUMNS, "position", "entry.*")


def _compute_pair_metrics(responses: DataFrame, listings: DataFrame) -> DataFrame:
    """Return listed pair entries with `price` and `volume` in TON, the pair's other asset."""
    token_position = col("token_position")
    scaled_price = col("middle") * coalesce("price_multiplier", lit(1.0))
    price = when(token_position == 1, try_divide(lit(1.0), scaled_price)).otherwise(
        scaled_price
    )
    volume = when(token_position == 0, col("second_asset_volume")).otherwise(
        col("first_asset_volume")
    )
    listed_entries = skew_join(
        _explode_pair_entries(responses), listings, ["pair_name"]
    )
    return listed_entries.withColumns({"price": price, "volume": volume})


def _extract_pair_list_quotes(responses: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the first valid entry per poll and pair."""
    order_by = ["response_id", "position"]
    valid_entries = _compute_pair_metrics(responses, listings).dropna(
        subset=_METRIC_COLUMNS
    )
    quotes = valid_entries.select(
        *_POLL_PAIR_KEY, *order_by, "address", "symbol", *_METRIC_COLUMNS
    )
    return first_per_key(quotes, _POLL_PAIR_KEY, order_by)


def _extract_usd_tickers(responses: DataFrame) -> DataFrame:
    """Deduplicate retries by keeping the first valid response per poll and pair."""
    tickers = filter_valid_responses(responses).select(
        "fetch_time", col("request").alias("pair_name"), "response_id", *_METRIC_COLUMNS
    )
    return first_per_key(tickers, _POLL_PAIR_KEY, ["response_id"])


def _convert_via_coin_quote(responses: DataFrame, listings: DataFrame) -> DataFrame:
    """Convert USD to TON using the TON/USD quote from the same poll."""
    rates = (
        _extract_usd_tickers(responses.filter(col("request") == COIN_PAIR))
        .select("fetch_time", col("price").alias("dollars_per_coin"))
        .filter(col("dollars_per_coin") != 0)
    )
    listed_tickers = skew_join(_extract_usd_tickers(responses), listings, ["pair_name"])
    return skew_join(listed_tickers, rates, ["fetch_time"]).withColumns(
        {name: col(name) / col("dollars_per_coin") for name in _METRIC_COLUMNS}
    )


def _get_usd_token_prices(builds: DataFrame, registry: DataFrame) -> DataFrame:
    return (
        builds.filter(col("mart") == TOP_MART)
        .join(get_registry_entries(registry, "usd_token"), "address", "left_semi")
        .select("build_time", "row_id", col("price").alias("coins_per_dollar"))
    )


def _convert_via_usd_token(
    responses: DataFrame, listings: DataFrame, rates: DataFrame
) -> DataFrame:
    """Convert USD to TON using the USD token's latest price published before the poll."""
    listed_tickers = skew_join(_extract_usd_tickers(responses), listings, ["pair_name"])
    return (
        as_of_join(
            listed_tickers,
            rates,
            [],
            at="fetch_time",
            since="build_time",
            tiebreak="row_id",
        )
        .filter(col("coins_per_dollar").isNotNull())
        .withColumns(
            {name: col(name) * col("coins_per_dollar") for name in _METRIC_COLUMNS}
        )
    )
