"""Trader segmentation using k-means on trading frequency, token diversity and volume."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    count,
    count_distinct,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
)

from ledgermart.constants import NANO
from ledgermart.functions.amounts import coalesce_zero
from ledgermart.functions.times import utc_date
from ledgermart.parallel import run_in_parallel
from ledgermart.plans.marts import Marts
from ledgermart.relational.frames import literal_rows
from ledgermart.sinks.scratch import materialize
from ledgermart.sinks.table import TableSpec
from ledgermart.sinks.warehouse import Output, Warehouse
from ledgermart.sources.inputs import Source

FEATURES = ("trades", "tokens_traded", "active_days", "volume_ton")

# One row per segment. Features are scaled as (ln(1 + feature) - mean) * factor, in FEATURES order.
SEGMENT_MODEL = TableSpec(
    "trader_segment_model",
    "segment int, centre array<double>, means array<double>, factors array<double>",
    key=("segment",),
)


def trader_segments(
    spark: SparkSession, source: Source, output: Output = None, segments: int = 5
) -> DataFrame:
    """Fit and persist the segment model, then assign each trader using the persisted copy."""
    profiles = materialize(build_trader_profiles(Marts(spark, source).direct_trades))
    model = Warehouse.of(spark, output)[SEGMENT_MODEL]
    model.replace(fit_segments(profiles, segments))
    return assign_segments(profiles, model.read())


def build_trader_profiles(trades: DataFrame) -> DataFrame:
    """Aggregate direct trades into one row of `FEATURES` per owner."""
    return trades.groupBy("swap_owner").agg(
        count("*").alias("trades"),
        count_distinct("token").alias("tokens_traded"),
        count_distinct(utc_date("swap_time")).alias("active_days"),
        greatest(F.sum("amount_ton").cast("double") / NANO, lit(0.0)).alias(
            "volume_ton"
        ),
    )


def fit_segments(profiles: DataFrame, segments: int, num_runs: int = 3) -> DataFrame:
    """Return `SEGMENT_MODEL` rows for the lowest-cost k-means run on standardised features."""
    spark = profiles.sparkSession
    log_features = [log1p(name) for name in FEATURES]
    trader_count, means, factors = profiles.agg(
        count("*"),
        array(*(coalesce_zero(avg(col)) for col in log_features)),
        array(
            *(
                coalesce_zero(when(F.min(col) < F.max(col), 1 / stddev_pop(col)))
                for col in log_features
            )
        ),
    ).first()
    centroids = [[0.0] * len(FEATURES)]
    if trader_count:
        features = profiles.select(
            array_to_vector(array(*_scale_features(means, factors)))
        ).toDF("features")
        estimators = (
            KMeans(k=segments, seed=seed, maxIter=50) for seed in range(num_runs)
        )
        models = run_in_parallel(
            spark, (partial(kmeans.fit, features) for kmeans in estimators)
        )
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        centroids = sorted(
            centroid.tolist() for centroid in best_model.clusterCenters()
        )
    rows = [
        (segment, centroid, means, factors)
        for segment, centroid in enumerate(centroids)
    ]
    return literal_rows(spark, SEGMENT_MODEL.schema, rows)


def assign_segments(profiles: DataFrame, model: DataFrame) -> DataFrame:
    """Add the `segment` of the nearest centroid. Segments are numbered by ascending trade count."""
    candidates = []
    for segment, centroid, means, factors in model.collect():
        offsets = (
            value - coord
            for value, coord in zip(_scale_features(means, factors), centroid)
        )
        distance = sum(offset * offset for offset in offsets)
        candidates.append(
            struct(distance.alias("distance"), lit(segment).alias("segment"))
        )
    return profiles.withColumn("segment", array_min(array(*candidates))["segment"])


def _scale_features(means: list[float], factors: list[float]) -> list[Column]:
    scaling = zip(FEATURES, means, factors, strict=True)
    return [(log1p(name) - mean) * factor for name, mean, factor in scaling]
