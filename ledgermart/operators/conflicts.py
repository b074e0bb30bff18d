"""Diagnostics for key conflicts that prevent a table from being published."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, get, lit, struct

from ledgermart.relational.joins import bloom_join, skew_join
from ledgermart.relational.running import with_row_number
from ledgermart.sinks.scratch import materialize


def with_staged_rows(table: DataFrame, staged: DataFrame) -> DataFrame:
    """Preview a load by appending staged rows whose key (the first column) is not in `table`."""
    key = table.columns[0]
    existing_keys = materialize(
        bloom_join(table.select(key), staged.select(key), [key], "left_semi")
    )
    return table.unionByName(staged.join(existing_keys, key, "left_anti"))


def diff_versions(conflicts: DataFrame) -> DataFrame:
    """Number the versions of each key (the first column) and report the columns that differ."""
    key, *value_cols = conflicts.columns
    numbered = materialize(with_row_number(conflicts, [key], value_cols, "version_no"))
    # Wrap values in a struct to make the comparison null-safe.
    differs = array(
        *(F.min(struct(name)) != F.max(struct(name)) for name in value_cols)
    )
    key_stats = numbered.groupBy(key).agg(
        count("*").alias("versions"), differs.alias("differs")
    )

    def filter_differing(values: list[Column]) -> Column:
        return F.filter(array(*values), lambda _, index: get("differs", index))

    return skew_join(numbered, key_stats, [key]).select(
        col(key).cast("string").alias("conflict_key"),
        "version_no",
        "versions",
        filter_differing([lit(name) for name in value_cols]).alias("differing_columns"),
        filter_differing([col(name).cast("string") for name in value_cols]).alias(
            "differing_values"
        ),
    )
