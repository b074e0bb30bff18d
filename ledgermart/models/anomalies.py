"""Anomaly detection for token and pool metrics, based on the history of each series.

A fixed threshold is too strict for a thinly traded token and too lenient for a stable one. Instead,
the typical change between builds is estimated per series from its median and interquartile range
(IQR), which are robust to past outliers.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lag,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from ledgermart.constants import DEFAULT_AS_OF, TOP_MART, TVL_MART
from ledgermart.functions.amounts import coalesce_zero
from ledgermart.functions.times import timestamp_lit, resolve_as_of
from ledgermart.operators.reports import filter_rows_with_address, deduplicate_per_build
from ledgermart.relational.frames import union_all
from ledgermart.relational.joins import skew_join
from ledgermart.sinks.scratch import materialize
from ledgermart.sinks.table import TableSpec
from ledgermart.sinks.warehouse import Output, Warehouse
from ledgermart.sources.inputs import Inputs, Source

METRICS = {
    TOP_MART: ("price", "market_volume_ton", "active_owners_24", "total_holders"),
    TVL_MART: ("tvl_ton",),
}

# A row with a null address holds the market-wide statistics for its metric.
ANOMALY_MODEL = TableSpec(
    "market_anomaly_model",
    "metric string, address string, typical_change double, spread double, moves bigint",
    key=("metric", "address"),
)

# Weight of the market-wide prior, in observations, when blended with per-series statistics.
MARKET_MOVES = 10

# Lower bound on the spread, so that a constant series does not alert on its first small change.
MIN_SPREAD = 0.01

# The IQR of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def market_anomaly_scores(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    as_of: datetime = DEFAULT_AS_OF,
    holdout_days: int = 1,
    threshold: float = 6.0,
) -> DataFrame:
    """Fit a baseline per series on older builds and score the moves in the holdout period.

    `score` approximates the absolute z-score. Moves scoring above `threshold` are flagged as
    `unusual`.
    """
    cutoff = timestamp_lit(resolve_as_of(as_of) - timedelta(days=holdout_days))
    moves = materialize(
        compute_series_moves(Inputs.of(spark, source)["earlier_builds"])
    )
    model = Warehouse.of(spark, output)[ANOMALY_MODEL]
    model.replace(fit_anomaly_model(moves.filter(col("build_time") < cutoff)))
    return score_moves(
        moves.filter(col("build_time") >= cutoff), model.read(), threshold
    )


def compute_series_moves(builds: DataFrame) -> DataFrame:
    """Compute the change in each metric between consecutive builds.

    `change` is the difference divided by the mean of the two values. It approximates the log ratio
    for small moves, but is bounded by 2 when a value is zero. A series has one row per build.
    """
    metric_values = union_all(
        deduplicate_per_build(filter_rows_with_address(builds, mart), *metrics)
        .withColumns({name: col(name).cast("double") for name in metrics})
        .withColumn("mart", lit(mart))
        .unpivot(["mart", "address", "build_time"], list(metrics), "metric", "value")
        for mart, metrics in METRICS.items()
    )
    series_window = Window.partitionBy("address", "metric").orderBy("build_time")
    value = col("value")
    previous = col("previous_value")
    change = try_divide(2 * (value - previous), F.abs(value) + F.abs(previous))
    return (
        metric_values.filter(F.abs(value) < float("inf"))
        .withColumn("previous_value", lag(value).over(series_window))
        .dropna(subset=["previous_value"])
        .withColumn("change", coalesce_zero(change))
    )


def fit_anomaly_model(moves: DataFrame) -> DataFrame:
    """Compute the `ANOMALY_MODEL` rows: one per series and one market-wide row per metric."""
    quartiles = percentile_approx("change", [0.25, 0.5, 0.75], 1000)
    return moves.groupingSets(
        [["metric", "address"], ["metric"]], "metric", "address"
    ).agg(
        quartiles[1].alias("typical_change"),
        ((quartiles[2] - quartiles[0]) / _NORMAL_IQR).alias("spread"),
        count("*").alias("moves"),
    )


def score_moves(moves: DataFrame, model: DataFrame, threshold: float) -> DataFrame:
    """Add `score` and `unusual` to rows from `compute_series_moves`."""
    stats = struct("typical_change", "spread", "moves")
    series_stats = model.select("metric", "address", stats.alias("own"))
    market_stats = model.filter(col("address").isNull()).select(
        "metric", stats.alias("market")
    )
    joined = skew_join(
        moves.join(series_stats, ["metric", "address"], "left"),
        market_stats,
        ["metric"],
        "left",
    )

    def blend_with_market(stat: str) -> Column:
        weight = coalesce_zero(col("own.moves") / (col("own.moves") + MARKET_MOVES))
        return weight * coalesce_zero(f"own.{stat}") + (1 - weight) * coalesce_zero(
            f"market.{stat}"
        )

    # All metrics except price are integers, so a change of one unit is never an anomaly.
    magnitude = greatest("value", "previous_value", lit(1))
    unit_change = when(col("metric") != "price", 1 / magnitude)
    spread = greatest(blend_with_market("spread"), unit_change, lit(MIN_SPREAD))
    score = F.abs(col("change") - blend_with_market("typical_change")) / spread
    return joined.select(
        *moves.columns, score.alias("score"), (score > threshold).alias("unusual")
    )
