"""Near-duplicate detection using ProbMinHash, LSH banding and exact verification.

Two texts match if the probability Jaccard similarity of their weighted shingles meets the
threshold. A duplicate class is a connected component of the match graph. No step enumerates all
pairs in a bucket or holds a whole group in memory:

1. Aggregate exact duplicates into a single node.
2. Select nodes that share a band as candidates; only their shingles are ever shuffled.
3. Prune candidates with too much weight in shingles that no other candidate has. This loses no
   matches, and empties buckets of unrelated texts that only share boilerplate.
4. Pick each bucket's most central member as its pivot and verify the other members against it.
5. Compare members that do not match their pivot with the pivot's other members in bounded tiles,
   each of which returns a spanning forest.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    inline,
    isnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from ledgermart.llm.batches import map_text, sanitize_text
from ledgermart.llm.shingles import (
    BAG_TYPE,
    Bags,
    band_keys,
    probability_jaccard,
    similarity_upper_bounds,
)
from ledgermart.relational.graphs import connected_components
from ledgermart.relational.joins import skew_join
from ledgermart.sinks.scratch import materialize, materialize_measuring

# Broadcast up to this many digests to avoid shuffling the documents.
MAX_BROADCAST_DIGESTS = 500_000

# Each text counts as at least this many shingles when sizing blocks, to also bound texts per block.
_MIN_LOAD = 250
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity s shares no band with probability (1 - s^band_size)^bands, which is 3 in
    a million at the threshold by default. `block_shingles` sizes the tiles and does not affect
    results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 5
    block_shingles: int = 250_000

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    def links(self, bag: tuple, other: tuple) -> bool:
        """Return whether two shingle bags are near duplicates."""
        return probability_jaccard(bag, other) >= self.threshold - _TOLERANCE


def find_duplicate_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return (doc_id, class_id), labelling each (doc_id, text) row with its class's smallest doc_id.

    Case, whitespace and punctuation are ignored. Null text is treated as empty, and texts without
    words only match exact duplicates. Duplicate rows are preserved. A null doc_id stays null, and
    class_id is null only if every doc_id in the class is null. Other columns are ignored, and empty
    input produces empty output.
    """
    sketches = _compute_sketches(docs, config)
    return skew_join(
        sketches, _find_multi_row_classes(docs, sketches, config), ["digest"], "left"
    ).select("doc_id", coalesce("class_id", "doc_id").alias("class_id"))


def drop_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest doc_id in each class.

    Classes are defined as in `find_duplicate_classes`. All columns are preserved, and identical
    rows are also reduced to one.
    """
    classes = _find_multi_row_classes(docs, _compute_sketches(docs, config), config)
    keyed_docs = docs.select(struct("*").alias("row"), _text_digest())
    classified_docs = _join_on_digest(keyed_docs, classes, "left")
    singletons = classified_docs.filter(col("leads").isNull())
    representatives = classified_docs.filter(
        col("leads") & col("row.doc_id").eqNullSafe(col("class_id"))
    )
    return singletons.unionByName(representatives.dropDuplicates(["digest"])).select(
        "row.*"
    )


def _text_digest() -> Column:
    return unhex(sha2(sanitize_text("text"), 256)).substr(1, 16).alias("digest")


def _join_on_digest(docs: DataFrame, digests: DataFrame, how: str) -> DataFrame:
    digests, num_digests = materialize_measuring(digests, count("*"))
    if num_digests <= MAX_BROADCAST_DIGESTS:
        return docs.join(broadcast(digests), "digest", how)
    return skew_join(docs, digests, ["digest"], how)


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return (doc_id, digest, buckets) with each document's text digest and LSH bucket keys."""

    def compute_bucket_keys(texts: pa.Array) -> pa.Array:
        bags = Bags.of_texts(texts, config.shingle_words)
        keys = band_keys(bags, config.bands, config.band_size)
        return pa.array(list(keys), pa.list_(pa.int64()))

    keys = map_text("text", compute_bucket_keys, "array<bigint>")
    return materialize(docs.select("doc_id", _text_digest(), keys.alias("buckets")))


def _find_multi_row_classes(
    docs: DataFrame, sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return (digest, class_id, leads) for each distinct text in a class with multiple rows.

    `leads` flags the single representative text of each class.
    """
    distinct_texts = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"),
        count("*").alias("copies"),
        first("buckets").alias("buckets"),
    )
    distinct_texts = materialize(
        distinct_texts.withColumn("node", monotonically_increasing_id())
    )
    components = connected_components(
        _find_duplicate_edges(docs, distinct_texts, config)
    )
    duplicates = (
        distinct_texts.join(components, "node", "left")
        .filter((col("copies") > 1) | col("component").isNotNull())
        .select("digest", "first_id", coalesce("component", "node").alias("component"))
    )
    representative = F.min(
        struct(isnull("first_id").alias("unnamed"), "first_id", "digest")
    )
    representatives = duplicates.groupBy("component").agg(
        representative.alias("leader")
    )
    return skew_join(duplicates, representatives, ["component"]).select(
        "digest",
        col("leader.first_id").alias("class_id"),
        (col("digest") == col("leader.digest")).alias("leads"),
    )


def _find_duplicate_edges(
    docs: DataFrame, distinct_texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return enough verified (src, dst) edges to connect all matching nodes that share a bucket."""
    node_buckets = distinct_texts.select("node", explode("buckets").alias("bucket"))
    shared_buckets = node_buckets.groupBy("bucket").count().filter(col("count") > 1)
    members = materialize(skew_join(node_buckets, shared_buckets, ["bucket"]))
    candidates = members.groupBy("node").agg(F.sum("count").alias("company"))
    bags = _build_shingle_bags(
        docs, candidates.join(distinct_texts.drop("buckets", "copies"), "node"), config
    )

    members = members.join(_prune_candidates(bags, config.threshold), "node")
    central_node = max_by("node", struct("company", "node"))
    pivots = members.groupBy("bucket").agg(central_node.alias("pivot"))
    pivot_pairs = skew_join(members, pivots, ["bucket"]).filter(
        col("node") != col("pivot")
    )
    pivot_pairs = _verify_pivot_pairs(
        pivot_pairs.select("pivot", "node").distinct(), bags, config
    )
    pivot_edges = pivot_pairs.filter("linked").select(
        col("pivot").alias("src"), col("node").alias("dst")
    )
    return pivot_edges.unionByName(_verify_tiles(pivot_pairs, bags, config))


def _build_shingle_bags(
    docs: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return (node, company, bag) for each candidate. This scans the documents a second time.

    `company` measures centrality: the total size of the node's shared buckets.
    """

    def shingle_texts(texts: pa.Array) -> pa.Array:
        return Bags.of_texts(texts, config.shingle_words).to_arrow()

    return materialize(
        _join_on_digest(
            docs.select("doc_id", "text", _text_digest()), candidates, "inner"
        )
        .filter(col("doc_id").eqNullSafe(col("first_id")))
        .dropDuplicates(["node"])
        .select(
            "node", "company", map_text("text", shingle_texts, BAG_TYPE).alias("bag")
        )
    )


def _prune_candidates(bags: DataFrame, threshold: float) -> DataFrame:
    """Return (node, company) for bags that share at least `threshold` of their weight with others."""
    node_shingles = bags.select(
        "node", inline(arrays_zip("bag.shingles", "bag.weights"))
    )
    unshared_weights = (
        node_shingles.toDF("node", "shingle", "weight")
        .groupBy("shingle")
        .agg(
            count("*").alias("bags"),
            F.max("node").alias("node"),
            F.max("weight").alias("own"),
        )
        .filter(col("bags") == 1)
        .groupBy("node")
        .agg(F.sum("own").alias("private"))
    )
    total_weight = aggregate("bag.weights", lit(0.0), lambda acc, weight: acc + weight)
    return materialize(
        bags.select("node", "company", total_weight.alias("total"))
        .join(unshared_weights, "node", "left")
        .filter(
            1 - coalesce("private", lit(0)) / col("total") >= threshold - _TOLERANCE
        )
        .select("node", "company")
    )


def _verify_pivot_pairs(
    pivot_pairs: DataFrame, bags: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Check each node against its pivot and return (pivot, node, load, linked)."""

    @arrow_udf("boolean")
    def is_near_duplicate(node_bags: pa.Array, pivot_bags: pa.Array) -> pa.Array:
        left = Bags.from_arrow(node_bags)
        right = Bags.from_arrow(pivot_bags)
        return pa.array(
            [config.links(left[i], right[i]) for i in range(len(left))], pa.bool_()
        )

    bags = bags.select("node", "bag")
    bag_pairs = pivot_pairs.join(bags, "node").join(
        bags.toDF("pivot", "pivot_bag"), "pivot"
    )
    load = greatest(size("bag.shingles"), lit(_MIN_LOAD)).alias("load")
    return materialize(
        bag_pairs.select(
            "pivot", "node", load, is_near_duplicate("bag", "pivot_bag").alias("linked")
        )
    )


def _verify_tiles(
    pivot_pairs: DataFrame, bags: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return (src, dst) edges between each pivot's unmatched members and its other members.

    Members that do not match the pivot are hash-partitioned into `loose` blocks numbered from 0,
    and those that do into the next `tied` blocks. Tile (left, right) pairs an unmatched block with
    itself or a later block.
    """

    def count_blocks(condition: Column) -> Column:
        return ceil(
            F.sum(when(condition, col("load")).otherwise(0)) / config.block_shingles
        )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return _find_spanning_edges(tile, config)

    is_match, unmatched_blocks, matched_blocks = map(col, ("linked", "loose", "tied"))
    group_sizes = pivot_pairs.groupBy("pivot").agg(
        count("*").alias("size"),
        count_blocks(~is_match).alias("loose"),
        count_blocks(is_match).alias("tied"),
    )
    node_hash = xxhash64("node")
    block = when(
        is_match, unmatched_blocks + pmod(node_hash, matched_blocks)
    ).otherwise(pmod(node_hash, unmatched_blocks))
    other_block = explode(
        sequence(
            lit(0),
            when(is_match, unmatched_blocks).otherwise(
                unmatched_blocks + matched_blocks
            )
            - 1,
        )
    )
    return (
        skew_join(
            pivot_pairs,
            group_sizes.filter((col("size") > 1) & (unmatched_blocks > 0)),
            ["pivot"],
        )
        .join(bags, "node")
        .select(
            "pivot",
            "node",
            "linked",
            "bag",
            block.alias("block"),
            other_block.alias("partner"),
        )
        .withColumns(
            {"left": least("block", "partner"), "right": greatest("block", "partner")}
        )
        .groupBy("pivot", "left", "right")
        .applyInArrow(find_tile_edges, "src bigint, dst bigint")
    )


def _find_spanning_edges(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Return a tile's spanning forest, verifying only unconnected pairs that could match."""
    blocks = tile["block"].to_numpy()
    nodes = tile["node"].to_numpy()
    left_rows, right_rows = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("left", "right")
    )
    sources, targets = [], []
    if len(left_rows) and len(right_rows):
        left_bags = right_bags = Bags.from_arrow(
            tile["bag"].take(left_rows).combine_chunks()
        )
        if left_rows[0] != right_rows[0]:
            right_bags = Bags.from_arrow(tile["bag"].take(right_rows).combine_chunks())
        is_candidate = (
            similarity_upper_bounds(left_bags, right_bags) >= config.threshold
        )
        components = (
            pc.if_else(tile["linked"], tile["pivot"], tile["node"]).to_numpy().copy()
        )
        for i in np.flatnonzero(is_candidate.any(axis=1)):
            candidates = np.flatnonzero(is_candidate[i])
            while len(
                candidates := candidates[
                    components[right_rows[candidates]] != components[left_rows[i]]
                ]
            ):
                j, candidates = candidates[0], candidates[1:]
                if config.links(left_bags[i], right_bags[j]):
                    sources.append(left_rows[i])
                    targets.append(right_rows[j])
                    components[components == components[left_rows[i]]] = components[
                        right_rows[j]
                    ]
    return pa.table({"src": nodes[sources], "dst": nodes[targets]})
