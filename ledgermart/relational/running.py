"""Skew-resistant running totals, ranks and as-of joins.

A plain window sends all rows for a key to one task. These helpers use a parallel prefix scan
instead: each key's rows are split into blocks along the sort order, each block is aggregated, a
small window over those aggregates gives each block its prefix, and blocks are scanned in parallel.
"""

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    desc_nulls_last,
    least,
    lit,
    spark_partition_id,
    struct,
    when,
)

from ledgermart.functions.amounts import to_column, coalesce_zero
from ledgermart.functions.times import DAY, HOUR, period_index
from ledgermart.relational.frames import union_all
from ledgermart.relational.joins import (
    key_hash,
    null_safe_join,
    bloom_filter,
    skew_join,
)
from ledgermart.relational.keys import last_per_key
from ledgermart.sinks.scratch import materialize, materialize_measuring

BLOCK_COLUMN = "_block"

# Maximum group size, in rows, that `scan_groups` processes in a single task.
MAX_WHOLE_GROUP = 50_000

SortOrder = Sequence[Column | str]
Measure = tuple[Callable[[Column | str], Column], Column | str]
Scan = Callable[..., DataFrame]


def assign_range_blocks(
    rows: DataFrame, keys: Sequence[str], order: SortOrder
) -> DataFrame:
    """Range-partition rows into numbered blocks of similar size, whatever the value distribution.

    The result is materialized so that block assignments are stable across reads.
    """
    partitioned = rows.repartitionByRange(*keys, *order)
    return materialize(partitioned.withColumn(BLOCK_COLUMN, spark_partition_id()))


def with_preceding_aggregates(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, **measures: Measure
) -> DataFrame:
    """For each `name=(aggregate, value)`, add the aggregate over the key's preceding rows.

    `rows` must already have `BLOCK_COLUMN`. The aggregate must be `F.sum`, `F.min` or `F.max`; the
    maximum of a struct that starts with the order columns gives the previous row. A key's first row
    gets null. Without keys, Spark warns of an unpartitioned window, but that window only processes
    one row per block.
    """
    with_values = rows.withColumns(
        {name: to_column(value) for name, (_, value) in measures.items()}
    )
    merge_measures = {
        name: (aggregate, name) for name, (aggregate, _) in measures.items()
    }
    block_aggregates = with_values.groupBy(*keys, BLOCK_COLUMN).agg(
        *_build_aggregates(merge_measures)
    )
    block_prefixes = _scan_single_window(
        block_aggregates, keys, [BLOCK_COLUMN], **merge_measures
    ).withColumn("_opener", lit(True))
    prefix_first_order = [desc_nulls_last("_opener"), *order]
    scanned = _scan_single_window(
        union_all([with_values, block_prefixes]),
        [*keys, BLOCK_COLUMN],
        prefix_first_order,
        **merge_measures,
    )
    return scanned.filter(col("_opener").isNull()).drop("_opener")


def scan_groups(
    rows: DataFrame, keys: Sequence[str], steps: Callable[[DataFrame, Scan], DataFrame]
) -> DataFrame:
    """Apply `steps`, a chain of per-group prefix scans, to groups of any size.

    `steps` receives a DataFrame and a function that works like `with_preceding_aggregates` on
    `keys` or a finer grouping. Group sizes are counted first. Small groups are shuffled once and
    use plain windows; only those above `MAX_WHOLE_GROUP` rows are split into blocks for each scan.
    """
    group_sizes = rows.groupBy(*keys).count()
    hot_keys = group_sizes.filter(col("count") > MAX_WHOLE_GROUP).select(*keys)
    hot_keys, hot_key_count = materialize_measuring(hot_keys, count("*"))
    if not hot_key_count:
        return steps(rows.repartition(*keys), _scan_single_window)
    small_group_results = steps(
        null_safe_join(rows, hot_keys, keys, "left_anti").repartition(*keys),
        _scan_single_window,
    )
    return small_group_results.unionByName(
        steps(null_safe_join(rows, hot_keys, keys, "left_semi"), _scan_in_blocks)
    )


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, name: str
) -> DataFrame:
    """Add a 1-based row number within each key as column `name`."""
    counted = _scan_in_blocks(rows, keys, order, **{name: (F.sum, lit(1))})
    return counted.withColumn(name, coalesce_zero(name) + 1)


def with_previous_time(
    rows: DataFrame, keys: Sequence[str], column: str, name: str
) -> DataFrame:
    """Add the key's previous timestamp as column `name`. Timestamps must be unique per key."""
    by_day = rows.withColumn(BLOCK_COLUMN, period_index(column, DAY))
    return with_preceding_aggregates(
        by_day, keys, [column], **{name: (F.max, column)}
    ).drop(BLOCK_COLUMN)


def with_following_aggregates(
    points: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    at: str,
    **measures: Measure,
) -> DataFrame:
    """For each row in `points`, add aggregates over its key's events with a greater `at`.

    `at` must be an integer column. Points with no later events are dropped. Each event joins to at
    most one row, however many points its key has: events after the key's last point are
    pre-aggregated into one row, and only those between its points need an ordered scan.

    The range of a key's points is looked up by key hash, which is much smaller than the key. A hash
    collision only widens the range, causing the affected keys to use the ordered scan.
    """
    hashed = key_hash(events, keys).alias("_hash")
    point_ranges = points.groupBy(hashed).agg(
        F.min(at).alias("_first"), F.max(at).alias("_last")
    )
    event_aggregates = materialize(
        skew_join(events.select("*", hashed), point_ranges, ["_hash"])
        .filter(col(at) > col("_first"))
        .groupBy(*keys, "_first", "_last", least(at, col("_last") + 1).alias("_step"))
        .agg(*_build_aggregates(measures))
    )
    points = bloom_filter(points, event_aggregates, keys)
    is_single_point = col("_first") == col("_last")
    totals = [
        event_aggregates.filter(is_single_point).select(
            *keys, col("_first").alias(at), *measures
        )
    ]
    multi_point_aggregates = event_aggregates.filter(~is_single_point).select(
        *keys, col("_step").alias(at), *measures
    )
    if not multi_point_aggregates.isEmpty():
        query_points = skew_join(
            points.select(*keys, at),
            multi_point_aggregates.select(*keys).distinct(),
            keys,
        )
        merge_measures = {
            name: (aggregate, name) for name, (aggregate, _) in measures.items()
        }
        timeline = (
            union_all([multi_point_aggregates, query_points])
            .groupBy(*keys, at)
            .agg(*_build_aggregates(merge_measures))
        )
        totals.append(_scan_in_blocks(timeline, keys, [desc(at)], **merge_measures))
    following_aggregates = union_all(totals).dropna(how="all", subset=list(measures))
    return skew_join(points, following_aggregates, [*keys, at])


def with_descending_rank(rows: DataFrame, column: str, rank_column: str) -> DataFrame:
    """Add `rank_column` as 1 + the number of rows with a greater value, dropping null values."""
    order = [desc(column)]
    value_counts = assign_range_blocks(
        rows.dropna(subset=[column]).groupBy(column).count(), [], order
    )
    ranks = with_preceding_aggregates(
        value_counts, [], order, above=(F.sum, "count")
    ).select(column, (coalesce_zero("above") + 1).alias(rank_column))
    return skew_join(rows, ranks, [column]).select(*rows.columns, rank_column)


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    column: str,
    probabilities: Mapping[str, Fraction],
) -> DataFrame:
    """Return each key's row count as `size` and an exact quantile for each named probability.

    The p-quantile of n rows is the value at sorted position ceil(p * n). Keys and values must be
    non-null.
    """
    value_counts = assign_range_blocks(
        rows.groupBy(*keys, column).count(), keys, [column]
    )
    group_sizes = value_counts.groupBy(*keys).agg(F.sum("count").alias("size"))
    distribution = skew_join(
        with_preceding_aggregates(value_counts, keys, [column], below=(F.sum, "count")),
        group_sizes,
        keys,
    )
    cumulative_count = coalesce_zero("below") + col("count")

    def quantile(probability: Fraction) -> Column:
        meets_threshold = (
            cumulative_count * probability.denominator
            >= col("size") * probability.numerator
        )
        return F.min(when(meets_threshold, col(column)))

    quantiles = (
        quantile(probability).alias(name) for name, probability in probabilities.items()
    )
    return distribution.groupBy(*keys, "size").agg(*quantiles)


def as_of_join(
    rows: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    at: str,
    since: str,
    tiebreak: str,
) -> DataFrame:
    """Left-join each row to its key's latest `history` row with `since` <= `at`.

    Ties on `since` are resolved by the greatest `tiebreak`. Both sides are deduplicated by key and
    timestamp and then scanned in hourly blocks, which avoids a range join.
    """
    value_columns = [name for name in history.columns if name not in (*keys, since)]
    changes = last_per_key(history, [*keys, since], [tiebreak]).select(
        *keys, col(since).alias(at), struct(since, *value_columns).alias("_change")
    )
    timeline = union_all([changes, rows.select(*keys, at).distinct()])
    scanned = with_preceding_aggregates(
        timeline.withColumn(BLOCK_COLUMN, period_index(at, HOUR)),
        keys,
        [at, col("_change").isNull()],
        _newest=(F.max, "_change"),
    )
    matches = scanned.filter(col("_change").isNull()).select(*keys, at, "_newest.*")
    return skew_join(rows, matches, [*keys, at], "left")


def _build_aggregates(measures: Mapping[str, Measure]) -> list[Column]:
    return [
        aggregate(value).alias(name) for name, (aggregate, value) in measures.items()
    ]


def _scan_single_window(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, **measures: Measure
) -> DataFrame:
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return rows.withColumns(
        {
            name: aggregate(value).over(preceding_window)
            for name, (aggregate, value) in measures.items()
        }
    )


def _scan_in_blocks(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, **measures: Measure
) -> DataFrame:
    return with_preceding_aggregates(
        assign_range_blocks(rows, keys, order), keys, order, **measures
    ).drop(BLOCK_COLUMN)
