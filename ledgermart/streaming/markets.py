"""Streaming jobs that incrementally update quotes, charts and rolling market metrics."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
)

from ledgermart.constants import EXCHANGES, TOP_MART
from ledgermart.functions.amounts import safe_divide, divide_and_round
from ledgermart.functions.times import (
    DAY,
    HOUR,
    period_index,
    period_start,
    timestamp_sequence,
)
from ledgermart.operators import reports, sketches, tickers, trades, transfers
from ledgermart.parallel import run_in_parallel
from ledgermart.plans.marts import Marts
from ledgermart.relational.frames import union_all
from ledgermart.relational.joins import skew_join
from ledgermart.sinks.layouts import DEX_SWAPS, QUOTE_SCHEMA, UNUSABLE_SCHEMA
from ledgermart.sinks.scratch import materialize
from ledgermart.sinks.swap_feed import SwapFeed
from ledgermart.sinks.table import TableSpec
from ledgermart.sinks.warehouse import Output, Warehouse
from ledgermart.sources.inputs import Inputs, Source
from ledgermart.sources.schemas import INPUT_SCHEMAS
from ledgermart.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    CachedLookup,
    StreamOptions,
    ValidatedTableStream,
    append_batch,
    merge_batch,
    run_stream,
    make_deduplicating_handler,
)

# Slide interval of the 24-hour rolling windows.
WINDOW_STEP = timedelta(minutes=20)

LIVE_RESPONSES = TableSpec(
    "live_answers",
    INPUT_SCHEMAS["http_responses"],
    key=("response_id",),
    dated_by="fetch_time",
)
LIVE_INVALID_RESPONSES = TableSpec(
    "live_unusable_answers", UNUSABLE_SCHEMA, key=("response_id", "problem")
)
LIVE_QUOTES = TableSpec(
    "live_quotes",
    f"platform string, {QUOTE_SCHEMA}",
    key=("platform", "check_time"),
    dated_by="check_time",
)
LIVE_CHARTS = TableSpec(
    "live_charts",
    """address string, hour_start timestamp, points bigint, price double, volume decimal(38,0),
    prices bigint, price_sum double, volumes bigint, volume_sum decimal(38,0)""",
    key=("address", "hour_start"),
    dated_by="hour_start",
)
LIVE_VOLUMES = TableSpec(
    "live_volumes",
    "window_end timestamp, platform string, token string, trades bigint, volume_nano decimal(38,0)",
    key=("window_end", "platform", "token"),
    dated_by="window_end",
)
LIVE_ACTIVITY = TableSpec(
    "live_activity",
    "window_end timestamp, token string, active_owners bigint, sketch binary",
    key=("window_end", "token"),
    dated_by="window_end",
)


def stream_tickers(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Stream HTTP responses from all exchanges into a single quote table.

    A response can affect other quotes in the same poll by supplying the coin's rate or superseding
    a retry. Responses are therefore stored, and any poll with a new response is fully reprocessed.
    """
    inputs = Inputs.of(spark, source)
    warehouse = Warehouse.of(spark, output)
    responses_table = warehouse[LIVE_RESPONSES]
    quotes_table = warehouse[LIVE_QUOTES]

    def write_error_report(batch_df: DataFrame) -> None:
        error_reports = (
            tickers.build_error_report(
                name, tickers.read_answers(batch_df, name), inputs["market_registry"]
            )
            for name in EXCHANGES
        )
        warehouse[LIVE_INVALID_RESPONSES].insert_new(union_all(error_reports))

    def update_quotes(batch_df: DataFrame) -> None:
        polls = batch_df.select("source", "fetch_time").distinct()
        responses = skew_join(
            responses_table.read(responses_table.days_of(polls)),
            polls,
            polls.columns,
            "left_semi",
        )
        registry = inputs["market_registry"]
        builds = inputs["earlier_builds"]
        quotes = tickers.parse_quotes(materialize(responses), registry, builds)
        quotes_table.merge(quotes, cleared=polls.toDF(*LIVE_QUOTES.key))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(responses_table, batch_df.distinct(), batch_id)
        run_in_parallel(
            spark,
            [partial(write_error_report, batch_df), partial(update_quotes, batch_df)],
        )

    from_exchange = col("source").isin(*EXCHANGES)
    response_stream = ValidatedTableStream(
        inputs, "http_responses", options, lambda df: df.filter(from_exchange)
    )
    response_stream.run(process_batch, warehouse, LIVE_QUOTES.name)
    return quotes_table.read()


def stream_hourly_prices(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Update each token's hourly price and volume chart as builds arrive."""
    warehouse = Warehouse.of(spark, output)
    charts_table = warehouse[LIVE_CHARTS]
    state_columns = {
        "prices": isnotnull("price").cast("bigint"),
        "price_sum": col("price"),
        "volumes": isnotnull("market_volume_ton").cast("bigint"),
        "volume_sum": col("market_volume_ton"),
    }
    agg_exprs = [
        *(F.sum(name).alias(name) for name in ("points", *state_columns)),
        safe_divide(F.sum("price_sum"), F.sum("prices")).alias("price"),
        divide_and_round(F.sum("volume_sum"), F.sum("volumes")).alias("volume"),
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        point_columns = {
            "hour_start": period_start("build_time", HOUR),
            "points": lit(1),
            **state_columns,
        }
        merge_batch(
            charts_table, batch_df.withColumns(point_columns), agg_exprs, batch_id
        )

    def filter_top_mart(builds: DataFrame) -> DataFrame:
        return reports.filter_rows_with_address(builds, TOP_MART)

    build_stream = ValidatedTableStream(
        Inputs.of(spark, source), "earlier_builds", options, filter_top_mart
    )
    build_stream.run(process_batch, warehouse, LIVE_CHARTS.name)
    return charts_table.read().drop(*state_columns)


def stream_volume_24h(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Update the rolling 24-hour volume per platform and token as swaps are published.

    The stream is seeded with the supplied swaps, falling back to those published in the output and
    then to those derived from the inputs. After that, any job that publishes swaps to the same
    output adds the new ones to the feed.
    """
    marts = Marts(spark, source)
    warehouse = Warehouse.of(spark, output)
    feed = SwapFeed(warehouse)
    volumes_table = warehouse[LIVE_VOLUMES]
    if not marts.has("dex_swaps") and warehouse[DEX_SWAPS].folders():
        marts.dex_swaps = warehouse[DEX_SWAPS].read()
    feed.open()
    feed.deliver(marts.dex_swaps)
    agg_exprs = [F.sum(name).alias(name) for name in ("trades", "volume_nano")]

    def process_batch(swaps: DataFrame, batch_id: int) -> None:
        step_totals = (
            trades.direct_trades(
                trades.explode_trade_sides(swaps, marts.inputs["market_registry"])
            )
            .groupBy(
                "platform",
                "token",
                period_start("swap_time", WINDOW_STEP).alias("step"),
            )
            .agg(count("*").alias("trades"), F.sum("amount_ton").alias("volume_nano"))
        )
        merge_batch(
            volumes_table, _explode_sliding_windows(step_totals), agg_exprs, batch_id
        )

    dedup_handler = make_deduplicating_handler(
        process_batch, warehouse, LIVE_VOLUMES.name, col("swap_time")
    )
    swap_stream = feed.stream(options.reader_options)
    run_stream(swap_stream, dedup_handler, warehouse, LIVE_VOLUMES.name, options)
    return volumes_table.read()


def stream_active_owners_24h(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain an approximate rolling 24-hour count of active owners per token.

    Each window stores its HLL sketch, so late transfers are counted and duplicates have no effect.
    """
    inputs = Inputs.of(spark, source)
    warehouse = Warehouse.of(spark, output)
    activity_table = warehouse[LIVE_ACTIVITY]
    token_lookup = CachedLookup(inputs, "jetton_wallets", transfers.wallet_tokens)
    merged_sketch = hll_union_agg("sketch")
    agg_exprs = [
        merged_sketch.alias("sketch"),
        hll_sketch_estimate(merged_sketch).alias("active_owners"),
    ]

    def process_batch(operations: DataFrame, batch_id: int) -> None:
        transfers_df = transfers.token_transfers(operations, token_lookup.current())
        step_sketches = sketches.build_owner_sketches(transfers_df, WINDOW_STEP, "step")
        merge_batch(
            activity_table, _explode_sliding_windows(step_sketches), agg_exprs, batch_id
        )

    ValidatedTableStream(inputs, "jetton_operations", options).run(
        process_batch, warehouse, LIVE_ACTIVITY.name
    )
    return activity_table.read().drop("sketch")


def _explode_sliding_windows(step_aggregates: DataFrame) -> DataFrame:
    """Explode each `step` aggregate into one row per window containing it, keyed by `window_end`.

    Rows are first repartitioned by token and day, so the exploded rows are partially aggregated
    before the next shuffle.
    """
    window_ends = timestamp_sequence(
        col("step") + WINDOW_STEP, WINDOW_STEP, DAY // WINDOW_STEP
    )
    repartitioned_df = step_aggregates.repartition("token", period_index("step", DAY))
    return repartitioned_df.withColumn("window_end", explode(window_ends)).drop("step")
