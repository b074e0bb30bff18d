"""Join helpers for skewed keys, nullable keys and selective lookups in large tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    ceil,
    col,
    count,
    element_at,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from ledgermart.sinks.scratch import materialize

# Bloom filter size in 64-bit words, and so the maximum number of rows `bloom_filter` broadcasts.
SIEVE_WORDS = 2**19


def skew_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split hot keys across tasks.

    Spark only splits a skewed partition if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. Aggregating by the join key on either side or
    after the join, as is common here, silently disables this and leaves the hot key in one task.
    Recomputing the key columns forces dedicated shuffles for the join. A side that is small enough
    is still broadcast.

    This blocks predicate pushdown on the join keys. If both sides are scans and the next step uses
    different keys, use a plain join, where Spark handles skew just as well.
    """
    joined = _with_opaque_keys(df, keys).join(
        _with_opaque_keys(other, keys), list(keys), how
    )
    return _with_opaque_keys(joined, keys)


def tiled_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], rows_per_tile: int = 1000
) -> DataFrame:
    """Perform a salted inner equi-join for keys that can have many rows on both sides.

    AQE detects skew by input size, so it misses keys where a few megabytes produce billions of
    pairs. Hot keys in `df` are salted into tiles, and matching `other` rows are replicated to each.
    """
    tile_counts = df.groupBy(*keys).agg(
        ceil(count("*") / rows_per_tile).alias("_tiles")
    )
    hot_keys = materialize(tile_counts.filter(col("_tiles") > 1))

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        with_tile_counts = side.join(hot_keys, list(keys), "left").fillna(1, ["_tiles"])
        return with_tile_counts.withColumn("_tile", salt).drop("_tiles")

    salted = with_salt(df, pmod(xxhash64(*df.columns), "_tiles"))
    replicated = with_salt(other, explode(sequence(lit(0), col("_tiles") - 1)))
    return salted.join(replicated, [*keys, "_tile"]).drop("_tile")


def null_safe_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Equi-join with null keys treated as equal. The output key columns come from `df`."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    other = _with_opaque_keys(other, keys).withColumnsRenamed(key_aliases)
    return df.join(other, join_conditions, how).drop(*key_aliases.values())


def with_membership(
    df: DataFrame, column: str, members: DataFrame, flag_column: str
) -> DataFrame:
    """Add `flag_column`, true where `column` has a value in the single-column `members`."""
    flagged_members = members.distinct().toDF(column).withColumn(flag_column, lit(True))
    return skew_join(df, flagged_members, [column], "left").withColumn(
        flag_column, col(flag_column).isNotNull()
    )


def bloom_filter(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Filter `df` to rows whose keys may occur in `lookup_df`, without shuffling `df`.

    Each lookup key sets three bits in a broadcast Bloom filter of bounded size. More keys raise the
    false positive rate, but there are no false negatives. Building the filter evaluates
    `lookup_df`, so it should be materialized or cheap to compute.
    """
    return df.join(*_build_bloom_filter(df, lookup_df, keys), "left_semi")


def with_bloom_flag(
    df: DataFrame, column: str, lookup_df: DataFrame, flag_column: str
) -> DataFrame:
    """Add `flag_column`, true where `column` passes a Bloom filter of single-column `lookup_df`."""
    joined = df.join(*_build_bloom_filter(df, lookup_df.toDF(column), [column]), "left")
    return joined.select(*df.columns, isnotnull("_word").alias(flag_column))


def bloom_filter_any(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like `bloom_filter`, but test each key column separately and keep rows that pass any."""
    flagged = df.withColumn("_passed", lit(False))
    passed = col("_passed")
    for key in keys:
        flagged = flagged.join(*_build_bloom_filter(df, lookup_df, [key]), "left")
        flagged = flagged.select(
            *df.columns, (passed | isnotnull("_word")).alias("_passed")
        )
    return flagged.filter(passed).drop("_passed")


def bloom_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or semi equi-join, Bloom-filtering `df` by `other` to reduce the shuffle."""
    return bloom_filter(df, other, keys).join(other, list(keys), how)


def key_hash(reference_df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a 64-bit hash of the key columns, cast to their types in `reference_df`."""
    return xxhash64(
        *(col(key).try_cast(reference_df.schema[key].dataType) for key in keys)
    )


def _build_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Return a broadcast Bloom filter of `lookup_df` keys and the join condition that probes it."""
    hashed = key_hash(df, keys)
    one = lit(1).cast("bigint")
    word_index = pmod(hashed, lit(SIEVE_WORDS))
    bit_positions = (
        shiftright(hashed, shift).bitwiseAND(63).cast("int") for shift in (40, 46, 52)
    )
    bitmask = reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", one, position) for position in bit_positions),
    )
    words = lookup_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    all_bits_set = bitmask.bitwiseAND(bitwise_not("_bits")) == 0
    return broadcast(words), (word_index == col("_word")) & all_bits_set


def _with_opaque_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.withColumns({key: element_at(array(key), 1) for key in keys})
