"""Freshness checks, pool TVL alerts and alert message formatting."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    max_by,
    posexplode,
    struct,
    timestamp_seconds,
    when,
)

from ledgermart.constants import EXCHANGES, TOP_MART, TVL_MART
from ledgermart.functions.amounts import divide_and_round, total
from ledgermart.functions.text import fill_template
from ledgermart.functions.times import (
    DAY,
    HOUR,
    age_seconds,
    timestamp_lit,
    period_start,
    seconds_between,
    timestamp_sequence,
)
from ledgermart.operators.reports import filter_rows_with_address
from ledgermart.relational.frames import explode_variants, union_all
from ledgermart.relational.running import with_previous_time
from ledgermart.sinks.scratch import materialize

# Maximum allowed age, in seconds, of each feed's latest row.
EXCHANGE_MAX_AGE = 400
TOP_LIST_MAX_AGE = 1800
SWAP_MAX_AGE_SECONDS = 3600
TRANSACTION_MAX_AGE_SECONDS = 60
OPERATION_MAX_AGE_SECONDS = 1800

# Maximum allowed sizes of the indexer's queues.
MAX_UNPARSED_MESSAGES = 3000
MAX_UNREAD_ACCOUNTS = 200

# Alert when a pool's TVL change reaches the percent threshold and exceeds the change threshold (TON),
# provided its old or new TVL exceeds the TVL threshold (TON).
ALERT_PERCENT_THRESHOLD = 10
ALERT_CHANGE_THRESHOLD = 2
ALERT_TVL_THRESHOLD = 1000

# Minimum hourly event count for a feed, as a percentage of its mean over the preceding 24 hours.
MIN_HOURLY_COUNT_PERCENT = 50

# Message templates, keyed by alert kind.
MESSAGE_TEMPLATES = {
    "lag": "🕗 {name}: {measured} (limit: {max_allowed})",
    "tvl": "❗️ {type}: #{symbol_a}_{symbol_b} on {platform}, {tvl_ton} TON ({address})",
    "image": "📛Unable to fetch image for {name} ({address}): 404",
    "floor": "📉 {subject}: {measured} events in the last hour (floor: {min_allowed})",
}


def freshness(
    quotes: DataFrame,
    builds: DataFrame,
    swaps: DataFrame,
    transactions: DataFrame,
    operations: DataFrame,
    messages: DataFrame,
    accounts: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Check feed lag and queue sizes, returning (name, measured, max_allowed, breached) for each.

    An empty feed still produces a row, with null `measured` and `breached` values.
    """

    def build_checks(
        df: DataFrame, threshold: int, metrics: dict[str, Column]
    ) -> DataFrame:
        aggregated = df.agg(*(metric.alias(name) for name, metric in metrics.items()))
        return aggregated.unpivot([], list(metrics), "name", "measured").withColumn(
            "max_allowed", lit(threshold).cast("bigint")
        )

    def lag_seconds(time_col: Column | str) -> Column:
        return age_seconds(F.max(time_col), as_of)

    exchange_lags = {
        f"{exchange} lag": lag_seconds(
            when(col("platform") == exchange, col("check_time"))
        )
        for exchange in EXCHANGES
    }
    top_builds = builds.filter(col("mart") == TOP_MART)
    unparsed_messages = messages.filter("parse_pending")
    unchecked_accounts = accounts.filter(col("last_check_time").isNull())
    chain_lag = lag_seconds(timestamp_seconds("utime"))
    results = [
        build_checks(quotes, EXCHANGE_MAX_AGE, exchange_lags),
        build_checks(
            top_builds,
            TOP_LIST_MAX_AGE,
            {"Top jetton datamart lag": lag_seconds("build_time")},
        ),
        build_checks(
            swaps,
            SWAP_MAX_AGE_SECONDS,
            {"Last DEX swap time": lag_seconds("swap_time")},
        ),
        build_checks(
            transactions,
            TRANSACTION_MAX_AGE_SECONDS,
            {"Last block from blockchain": chain_lag},
        ),
        build_checks(
            operations, OPERATION_MAX_AGE_SECONDS, {"Jetton operations": chain_lag}
        ),
        build_checks(
            unparsed_messages, MAX_UNPARSED_MESSAGES, {"Parse queue size": count("*")}
        ),
        build_checks(
            unchecked_accounts,
            MAX_UNREAD_ACCOUNTS,
            {"Unparsed accounts size": count("*")},
        ),
    ]
    return union_all(results).withColumn(
        "breached", col("measured") > col("max_allowed")
    )


def find_run_gaps(quotes: DataFrame, builds: DataFrame, as_of: datetime) -> DataFrame:
    """Find gaps between consecutive collector runs or top-token builds that exceed the feed's max age."""
    polls = quotes.select("platform", "check_time", lit(EXCHANGE_MAX_AGE))
    top_builds = builds.filter(col("mart") == TOP_MART).select(
        "mart", "build_time", lit(TOP_LIST_MAX_AGE)
    )
    # Each run ends a gap. Add `as_of` for every feed with at least one run to detect ongoing gaps.
    gap_ends = (
        polls.union(top_builds)
        .toDF("feed", "gap_end", "max_age")
        .filter(col("gap_end") < timestamp_lit(as_of))
        .withColumn("gap_end", explode(array("gap_end", timestamp_lit(as_of))))
        .distinct()
    )
    return (
        with_previous_time(gap_ends, ["feed", "max_age"], "gap_end", "gap_start")
        .withColumn("gap_seconds", seconds_between("gap_start", "gap_end"))
        .withColumn("ongoing", col("gap_end") == timestamp_lit(as_of))
        .filter(col("gap_seconds") > col("max_age"))
        .select("feed", "gap_start", "gap_end", "gap_seconds", "ongoing")
    )


def check_hourly_counts(
    events: DataFrame, as_of: datetime, min_percent: int = MIN_HOURLY_COUNT_PERCENT
) -> DataFrame:
    """Check hourly event counts against `min_percent` of the mean over the preceding 24 hours.

    `events` has columns (feed, platform, time). An hour starting before `as_of` is included if the
    feed and platform have any events in that hour or the preceding 24 hours.
    """
    series_keys = ["feed", "platform"]
    lookback_hours = DAY // HOUR
    counts = events.groupBy(
        *series_keys, period_start("time", HOUR).alias("hour")
    ).count()
    target_hours = posexplode(
        timestamp_sequence("hour", HOUR, lookback_hours + 1)
    ).alias("age", "hour_start")
    min_count = call_function(
        "div", col("previous_24h") * min_percent, lit(100 * lookback_hours)
    )
    return (
        counts.select(*series_keys, "count", target_hours)
        .filter(col("hour_start") < timestamp_lit(as_of))
        .groupBy(*series_keys, "hour_start")
        .agg(
            total("count", col("age") == 0).alias("measured"),
            total("count", col("age") > 0).alias("previous_24h"),
        )
        .withColumn("min_allowed", min_count)
        .withColumn("breached", col("measured") < col("min_allowed"))
    )


def build_low_count_alerts(hourly_checks: DataFrame, as_of: datetime) -> DataFrame:
    """Build an alert per `check_hourly_counts` breach in the last full hour, timestamped at its end."""
    hour_end = period_start(timestamp_lit(as_of), HOUR)
    breaches = hourly_checks.filter(
        col("breached") & (col("hour_start") == hour_end - HOUR)
    )
    with_subject = breaches.withColumn("subject", concat_ws(" ", "feed", "platform"))
    return _format_alerts(with_subject, "floor", "subject", hour_end)


def latest_pool_alerts(
    builds: DataFrame,
    min_percent: int = ALERT_PERCENT_THRESHOLD,
    min_pool: int = ALERT_TVL_THRESHOLD,
) -> DataFrame:
    """Run `detect_pool_alerts` on the latest build. With no previous build, every pool is new."""
    history = filter_rows_with_address(builds, TVL_MART)
    latest_two_builds = (
        history.select("build_time").distinct().orderBy(desc("build_time")).limit(2)
    )
    previous_time = when(count("*") == 2, F.min("build_time")).alias("previous_time")
    build_pair = materialize(
        latest_two_builds.agg(F.max("build_time").alias("build_time"), previous_time)
    )
    start_time = build_pair.select(least("build_time", "previous_time")).scalar()
    recent_history = history.filter(col("build_time") >= start_time)
    return detect_pool_alerts(recent_history, build_pair, min_percent, min_pool).drop(
        "build_time"
    )


def detect_pool_alerts(
    history: DataFrame,
    build_pairs: DataFrame,
    min_percent: int = ALERT_PERCENT_THRESHOLD,
    min_pool: int = ALERT_TVL_THRESHOLD,
    min_change: int = ALERT_CHANGE_THRESHOLD,
) -> DataFrame:
    """Detect new pools, missing pools and large TVL changes for each (build_time, previous_time) pair.

    The percentage change is relative to the newer value.
    """
    detail_cols = ["platform", "symbol_a", "symbol_b", "tvl_ton"]
    comparison_sides = build_pairs.withColumnRenamed("build_time", "step").select(
        "step",
        explode_variants(
            {"build_time": "step", "is_newer": lit(True)},
            {"build_time": "previous_time", "is_newer": lit(False)},
        ),
    )

    def get_latest_row(condition: Column) -> Column:
        return max_by(struct(*detail_cols), when(condition, col("row_id")))

    compared = (
        history.join(comparison_sides, "build_time")
        .groupBy(col("step").alias("build_time"), "address")
        .agg(
            get_latest_row(col("is_newer")).alias("new"),
            get_latest_row(~col("is_newer")).alias("old"),
        )
    )
    new_tvl = col("new.tvl_ton")
    old_tvl = col("old.tvl_ton")
    percent_change = when(
        new_tvl > 0, divide_and_round(100 * (new_tvl - old_tvl), new_tvl)
    ).otherwise(0)
    is_significant_change = (
        (F.abs(new_tvl - old_tvl) > min_change)
        & (F.abs("percent") >= min_percent)
        & (greatest(new_tvl, old_tvl) > min_pool)
    )
    alert_type = (
        when(col("old").isNull(), "new pool")
        .when(col("new").isNull(), "missing pool")
        .when(
            is_significant_change,
            fill_template("delta {percent}%: {old.tvl_ton} => {new.tvl_ton}"),
        )
    )
    return (
        compared.withColumns(
            {"percent": percent_change, "shown": coalesce("new", "old")}
        )
        .select("build_time", "address", alert_type.alias("type"), "shown.*")
        .dropna(subset=["type"])
    )


def build_alert_messages(
    checks: DataFrame,
    changed_pools: DataFrame,
    listed_tokens: DataFrame,
    images: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Build one message per breached check, pool alert and listed token with no image."""
    tokens_with_images = images.filter(col("kind") != "missing")
    alerts = {
        "lag": (checks.filter("breached"), "name"),
        "tvl": (changed_pools, "address"),
        "image": (
            listed_tokens.join(tokens_with_images, "address", "left_anti"),
            "address",
        ),
    }
    return union_all(
        _format_alerts(df, kind, subject_col, timestamp_lit(as_of))
        for kind, (df, subject_col) in alerts.items()
    )


def _format_alerts(
    df: DataFrame, kind: str, subject_col: str, alert_time: Column
) -> DataFrame:
    return df.select(
        alert_time.alias("alert_time"),
        lit(kind).alias("kind"),
        col(subject_col).alias("subject"),
        fill_template(MESSAGE_TEMPLATES[kind]).alias("message"),
    )
