"""Streaming jobs for feed freshness monitoring and pool TVL alerts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, timestamp_seconds

from ledgermart.constants import DEFAULT_AS_OF, TOP_MART, TVL_MART
from ledgermart.functions.times import age_seconds, resolve_as_of
from ledgermart.operators import monitoring, reports
from ledgermart.relational.frames import empty_frame, literal_rows, union_all
from ledgermart.relational.running import with_previous_time
from ledgermart.sinks.scratch import materialize
from ledgermart.sinks.table import TableSpec
from ledgermart.sinks.warehouse import Output, Warehouse
from ledgermart.sources.inputs import Inputs, Source
from ledgermart.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    ValidatedTableStream,
    append_batch,
    read_stream,
    run_stream,
)

FEED_MAX_AGES = {
    "chain_transactions": monitoring.TRANSACTION_MAX_AGE_SECONDS,
    "jetton_operations": monitoring.OPERATION_MAX_AGE_SECONDS,
    TOP_MART: monitoring.TOP_LIST_MAX_AGE,
}

LIVE_FEEDS = TableSpec(
    "live_feeds",
    "feed string, newest_time timestamp, rows_seen bigint, max_allowed bigint",
    key=("feed",),
)
LIVE_POOL_VALUES = TableSpec(
    "live_pool_values",
    """row_id bigint, build_time timestamp, address string, platform string, symbol_a string,
    symbol_b string, tvl_ton decimal(38,0)""",
    key=("row_id",),
    dated_by="build_time",
)
LIVE_BUILD_TIMES = TableSpec(
    "live_build_times", "build_time timestamp", key=("build_time",)
)
LIVE_POOL_ALERTS = TableSpec(
    "live_pool_alerts",
    """build_time timestamp, address string, type string, platform string, symbol_a string,
    symbol_b string, tvl_ton decimal(38,0)""",
    key=("build_time",),
    dated_by="build_time",
)


def stream_freshness(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    as_of: datetime = DEFAULT_AS_OF,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Track the latest event time of each chain feed and return the `feed_status` at `as_of`."""
    inputs = Inputs.of(spark, source)
    warehouse = Warehouse.of(spark, output)
    builds = read_stream(inputs, "earlier_builds", options).filter(
        col("mart") == TOP_MART
    )
    event_streams = [
        builds.select(col("mart").alias("feed"), col("build_time").alias("time")),
        *(
            read_stream(inputs, feed, options).select(
                lit(feed).alias("feed"), timestamp_seconds("utime").alias("time")
            )
            for feed in ("chain_transactions", "jetton_operations")
        ),
    ]
    progress = (
        union_all(event_streams)
        .groupBy("feed")
        .agg(F.max("time").alias("newest_time"), count("*").alias("rows_seen"))
    )
    max_ages = literal_rows(
        spark, "feed string, max_allowed bigint", list(FEED_MAX_AGES.items())
    )

    def process_batch(feeds: DataFrame, _batch_id: int) -> None:
        warehouse[LIVE_FEEDS].replace(
            max_ages.join(feeds, "feed", "left").fillna(0, ["rows_seen"])
        )

    if not warehouse[LIVE_FEEDS].exists():
        process_batch(empty_frame(spark, progress.schema), 0)
    run_stream(
        progress, process_batch, warehouse, LIVE_FEEDS.name, options, mode="complete"
    )
    return feed_status(spark, warehouse, resolve_as_of(as_of))


def feed_status(spark: SparkSession, output: Output, as_of: datetime) -> DataFrame:
    """Return each feed's stored progress, its lag at `as_of` and whether the lag exceeds its limit.

    Lag is computed at read time because a stalled feed triggers no writes.
    """
    lag = age_seconds("newest_time", as_of)
    progress = Warehouse.of(spark, output)[LIVE_FEEDS].read()
    return progress.select(
        "feed",
        "newest_time",
        "rows_seen",
        lag.alias("lag_seconds"),
        "max_allowed",
        (lag > col("max_allowed")).alias("breached"),
    )


def stream_tvl_alerts(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    min_percent: int = monitoring.ALERT_PERCENT_THRESHOLD,
    min_tvl: int = monitoring.ALERT_TVL_THRESHOLD,
) -> DataFrame:
    """Generate pool TVL alerts for each build as it arrives.

    A build can arrive late or span several batches. Whenever it receives new rows, its alerts and
    those of the next build are recomputed, replacing any that were based on incomplete data.
    """
    warehouse = Warehouse.of(spark, output)
    tvl_table = warehouse[LIVE_POOL_VALUES]
    build_times_table = warehouse[LIVE_BUILD_TIMES]
    exploded_times = explode(array("build_time", "previous_time"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(tvl_table, batch_df, batch_id)
        updated_builds = batch_df.select("build_time").distinct()
        build_times_table.insert_new(updated_builds)
        build_pairs = materialize(
            with_previous_time(
                build_times_table.read(), [], "build_time", "previous_time"
            )
            .dropna()
            .withColumn("either", exploded_times)
            .join(updated_builds.toDF("either"), "either", "left_semi")
            .drop("either")
            .distinct()
        )
        history = tvl_table.read(
            tvl_table.days_of(build_pairs.select(exploded_times.alias("build_time")))
        )
        alerts = monitoring.detect_pool_alerts(
            history, build_pairs, min_percent, min_tvl
        )
        warehouse[LIVE_POOL_ALERTS].merge(alerts, cleared=build_pairs)

    def filter_tvl_mart(builds: DataFrame) -> DataFrame:
        return reports.filter_rows_with_address(builds, TVL_MART)

    build_stream = ValidatedTableStream(
        Inputs.of(spark, source), "earlier_builds", options, filter_tvl_mart
    )
    build_stream.run(process_batch, warehouse, LIVE_POOL_ALERTS.name)
    return warehouse[LIVE_POOL_ALERTS].read()
