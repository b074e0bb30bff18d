"""Approximate aggregations using bounded-size sketches."""

import math
from collections.abc import Sequence
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    call_function,
    col,
    collect_list,
    count,
    desc,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    row_number,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from ledgermart.functions.amounts import total
from ledgermart.functions.times import DAY, period_index, period_start, utc_date
from ledgermart.operators.transfers import explode_participants
from ledgermart.relational.joins import skew_join, tiled_join, with_membership
from ledgermart.relational.running import exact_quantiles
from ledgermart.sinks.scratch import materialize, materialize_measuring

# 2^14 HyperLogLog buckets: a standard error under 1% in at most 16 KB, and far less for small sets.
OWNER_SKETCH_BITS = 14

ROLLING_DAYS = (1, 7, 30)

TRADE_QUANTILES = {
    "p50_nano": Fraction(50, 100),
    "p90_nano": Fraction(90, 100),
    "p99_nano": Fraction(99, 100),
}

# Number of groups used to merge the per-partition frequent-items sketches in parallel.
_MERGE_GROUPS = 256


def build_owner_sketches(
    transfers: DataFrame, period: timedelta, start_column: str
) -> DataFrame:
    """Build an HLL `sketch` of senders and receivers per `token` and period start (`start_column`)."""
    return (
        explode_participants(transfers)
        .dropna(subset=["owner"])
        .groupBy("token", period_start("transfer_time", period).alias(start_column))
        .agg(hll_sketch_agg(xxhash64("owner"), OWNER_SKETCH_BITS).alias("sketch"))
    )


def estimate_rolling_active_owners(
    daily_sketches: DataFrame, window_days: Sequence[int] = ROLLING_DAYS
) -> DataFrame:
    """Estimate distinct active owners over rolling windows ending at each daily sketch."""

    def estimate_owners(days: int) -> Column:
        date_window = Window.partitionBy("token").orderBy(
            period_index("day_start", DAY)
        )
        merged = hll_union_agg("sketch").over(date_window.rangeBetween(1 - days, 0))
        return hll_sketch_estimate(merged).alias(f"owners_{days}d")

    activity_date = utc_date("day_start").alias("activity_date")
    return daily_sketches.select(
        "token", activity_date, *map(estimate_owners, window_days)
    )


def compute_trade_size_quantiles(trades: DataFrame) -> DataFrame:
    """Compute discrete (non-interpolated) trade size quantiles per platform and token.

    Spark's quantile sketch stores doubles, which cannot represent every amount. Sizes are instead
    counted and ranked in blocks, which is exact and spreads a hot token across many tasks.
    """
    sizes = trades.select(struct("platform", "token").alias("group"), "amount_ton")
    return exact_quantiles(sizes, ["group"], "amount_ton", TRADE_QUANTILES).select(
        "group.*", col("size").alias("trades"), *TRADE_QUANTILES
    )


def find_heavy_hitter_accounts(
    messages: DataFrame, registry: DataFrame, share: float = 0.001
) -> DataFrame:
    """Find all accounts that receive at least `share` of messages, and none below `share / 2`.

    Scans once and shuffles only frequent-items sketches. The sketches are sized to keep the error
    under a quarter of `share`, and the threshold is midway between the two bounds.
    """
    top_k = lit(round(8 / share))
    max_items_tracked = lit(round(24 / share))
    top_destinations = call_function(
        "approx_top_k", col("destination"), top_k, max_items_tracked
    )
    summaries, total_messages = materialize_measuring(
        messages.filter(col("destination").isNotNull())
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(top_destinations.alias("leaders"), count("*").alias("messages")),
        total("messages"),
    )
    heavy_hitters = (
        summaries.select(inline("leaders"))
        .groupBy(col("item").alias("address"))
        .agg(F.sum("count").alias("message_count"))
        .filter(col("message_count") >= 0.75 * share * total_messages)
    )
    return with_membership(
        heavy_hitters, "address", registry.select("address"), "registered"
    )


def estimate_holder_overlaps(
    holdings: DataFrame,
    min_overlap: float = 0.3,
    min_holders: int = 5,
    sketch_size: int = 1000,
) -> DataFrame:
    """Find token pairs whose holder sets have a Jaccard similarity of at least `min_overlap`.

    Each token's sketch holds its `sketch_size` smallest holder hashes. The estimate is exact when
    the union of two holder sets is smaller than that. Otherwise it has sampling error, so pairs
    within three standard errors of `min_overlap` are also returned.
    """
    sketch_entries = materialize(
        _build_bottom_k_sketches(holdings, min_holders, sketch_size)
    )
    sketches = sketch_entries.groupBy("token").agg(collect_list("holder"))
    pairs = _find_overlap_candidates(sketch_entries, min_overlap, sketch_size)
    for side in "ab":
        token_column = f"token_{side}"
        pairs = skew_join(
            pairs, sketches.toDF(token_column, f"sketch_{side}"), [token_column]
        )
    union_sketch = F.slice(
        sort_array(array_union("sketch_a", "sketch_b")), 1, sketch_size
    )
    intersection = array_intersect(
        array_intersect("sketch_a", "sketch_b"), union_sketch
    )
    overlap = size(intersection) / size(union_sketch)
    return pairs.filter(
        overlap >= _min_accepted_estimate(min_overlap, size(union_sketch), sketch_size)
    ).select("token_a", "token_b", overlap.alias("overlap"))


def _min_accepted_estimate(
    min_overlap: float, union_size: Column, sketch_size: int
) -> Column:
    """Return the lowest accepted estimate for a token pair with `union_size` distinct holders."""
    margin = 3 * math.sqrt(min_overlap * (1 - min_overlap) / sketch_size)
    return when(union_size < sketch_size, min_overlap).otherwise(min_overlap - margin)


def _build_bottom_k_sketches(
    holdings: DataFrame, min_holders: int, sketch_size: int
) -> DataFrame:
    """Return one row per sketch entry: `token`, the `holder` hash and the token's `holders` count.

    Hashes are uniformly distributed, so the holder count predicts the sketch's cutoff. Only hashes
    under a conservative bound are ranked: a few thousand per token, regardless of holder count.
    """
    hashed = materialize(holdings.select("token", xxhash64("owner").alias("holder")))
    holder_counts = hashed.groupBy("token").agg(count("*").alias("holders"))
    expected_rank = (col("holder") / 2.0**64 + 0.5) * col("holders")
    return (
        skew_join(
            hashed, holder_counts.filter(col("holders") >= min_holders), ["token"]
        )
        .filter(expected_rank <= 2 * sketch_size + 100)
        .withColumn(
            "place", row_number().over(Window.partitionBy("token").orderBy("holder"))
        )
        .filter(col("place") <= sketch_size)
        .drop("place")
    )


def _find_overlap_candidates(
    sketch_entries: DataFrame, min_overlap: float, sketch_size: int
) -> DataFrame:
    """Use prefix filtering to find sketch pairs that could reach `min_overlap`.

    With holders ordered from rarest to most common, two sketches that must share n holders also
    share one outside their last n - 1 (Bayardo, Ma and Srikant, "Scaling up all pairs similarity
    search"). Holders of many tokens sort last, so they generate candidates only where there are
    enough of them to reach the threshold on their own.
    """
    holder_frequencies = sketch_entries.groupBy("holder").agg(
        count("*").alias("tokens")
    )
    frequency_window = Window.partitionBy("token").orderBy(desc("tokens"), "holder")
    shared_holders = skew_join(
        sketch_entries, holder_frequencies.filter(col("tokens") > 1), ["holder"]
    )
    shared_holders = materialize(
        shared_holders.withColumn("from_end", row_number().over(frequency_window))
    )

    def select_prefix(
        alias: str, min_union_size: Column, max_union_size: Column
    ) -> DataFrame:
        threshold = _min_accepted_estimate(min_overlap, max_union_size, sketch_size)
        min_intersection_size = threshold * least(min_union_size, lit(sketch_size))
        prefix_entries = shared_holders.filter(
            col("from_end") >= F.round(min_intersection_size, 6)
        )
        return prefix_entries.select("holder", struct("holders", "token").alias(alias))

    holder_count = col("holders")
    smaller_prefix = select_prefix(
        "smaller", 2 * holder_count / (1 + min_overlap), holder_count / min_overlap
    )
    larger_prefix = select_prefix("larger", holder_count, 2 * holder_count)
    token_columns = ["smaller.token", "larger.token"]
    return (
        tiled_join(smaller_prefix, larger_prefix, ["holder"])
        .filter(col("smaller") < col("larger"))
        .filter(col("smaller.holders") >= min_overlap * col("larger.holders"))
        .select(
            least(*token_columns).alias("token_a"),
            greatest(*token_columns).alias("token_b"),
        )
        .distinct()
    )
