"""User-facing reports derived from the stored history of mart builds."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, struct, unix_seconds

from ledgermart.constants import PLATFORM_MART, TOP_MART
from ledgermart.functions.amounts import percent_change, divide_and_round
from ledgermart.functions.times import DAY, HOUR, to_utc, timestamp_lit, period_start
from ledgermart.relational.keys import last_per_key, filter_to_max
from ledgermart.relational.running import with_descending_rank
from ledgermart.sinks.scratch import materialize

# The public list shows tokens above the volume threshold (in TON) or below the rank threshold.
DISPLAY_VOLUME_THRESHOLD = 300
DISPLAY_RANK_THRESHOLD = 10

MAX_CHART_RANGE = timedelta(days=7)

# Maps each metric in the public list to its day-over-day change column.
TREND_COLUMNS = {
    "price": "price_percent",
    "market_volume_ton": "volume_percent",
    "total_holders": "holders_percent",
    "active_owners_24": "active_owners_percent",
}


def filter_rows_with_address(builds: DataFrame, mart: str) -> DataFrame:
    """Filter one mart's build history to rows with a non-null token or pool address."""
    return builds.filter((col("mart") == mart) & col("address").isNotNull())


def deduplicate_per_build(history: DataFrame, *columns: str) -> DataFrame:
    """Keep the last row per (`build_time`, `address`), returning that key and `columns`."""
    key = ["build_time", "address"]
    return last_per_key(history.select(*key, "row_id", *columns), key, ["row_id"]).drop(
        "row_id"
    )


def top_list(
    builds: DataFrame,
    as_of: datetime,
    min_volume: int = DISPLAY_VOLUME_THRESHOLD,
    below_rank: int = DISPLAY_RANK_THRESHOLD,
) -> DataFrame:
    """Return the latest build's top tokens, with changes since the last build over a day old."""
    history = filter_rows_with_address(builds, TOP_MART)
    older_builds = history.filter(col("build_time") < timestamp_lit(as_of - DAY))
    latest = materialize(
        deduplicate_per_build(
            filter_to_max(history, "build_time"), "symbol", *TREND_COLUMNS
        )
    )
    previous = deduplicate_per_build(
        filter_to_max(older_builds, "build_time"), *TREND_COLUMNS
    ).select("address", struct(*TREND_COLUMNS).alias("previous"))
    changes = [
        percent_change(col(metric), col(f"previous.{metric}"), metric != "price").alias(
            trend_column
        )
        for metric, trend_column in TREND_COLUMNS.items()
    ]
    rank_column = "market_volume_rank"
    return (
        with_descending_rank(latest, "market_volume_ton", rank_column)
        .filter(
            (col("market_volume_ton") > min_volume) | (col(rank_column) < below_rank)
        )
        .join(previous, "address", "left")
        .select(
            "address",
            col("symbol").alias("name"),
            rank_column,
            *TREND_COLUMNS,
            *changes,
        )
    )


def latest_platform_volumes(builds: DataFrame) -> DataFrame:
    """Return the latest build's platform volumes, with the market total on every row."""
    latest = filter_to_max(builds.filter(col("mart") == PLATFORM_MART), "build_time")
    market_total = latest.agg(F.sum("market_volume_ton")).scalar()
    return latest.select(
        "build_time",
        "platform",
        "market_volume_ton",
        market_total.alias("total_volume_ton"),
    )


def chart_point_aggregates() -> list[Column]:
    """Return aggregates for mean `price` and mean `volume` (in whole TON) across builds."""
    volume = divide_and_round(F.sum("market_volume_ton"), count("market_volume_ton"))
    return [avg("price").alias("price"), volume.alias("volume")]


def get_price_history(
    builds: DataFrame,
    end: datetime,
    start: datetime | None = None,
    token: str | None = None,
) -> DataFrame:
    """Return hourly chart points for builds in (`start`, `end`], newest first for each token."""
    start = start or end - MAX_CHART_RANGE
    span = to_utc(end) - to_utc(start)
    if span < timedelta(0):
        raise ValueError("the end of a chart must not be before its start")
    if span > MAX_CHART_RANGE:
        raise ValueError(f"a chart covers at most {MAX_CHART_RANGE.days} days")
    history = filter_rows_with_address(builds, TOP_MART).filter(
        (col("build_time") > timestamp_lit(start))
        & (col("build_time") <= timestamp_lit(end))
    )
    if token is not None:
        history = history.filter(col("address") == token)
    return (
        history.groupBy(
            "address", unix_seconds(period_start("build_time", HOUR)).alias("ts")
        )
        .agg(*chart_point_aggregates())
        .orderBy("address", desc("ts"))
    )
