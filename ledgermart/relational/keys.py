"""Deduplication by key and unique key validation."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, struct, to_json, when

from ledgermart.relational.joins import bloom_join
from ledgermart.sinks.scratch import materialize


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key by `order`. Each map task shuffles only one row per key."""
    return _select_row_per_key(df, keys, order, max_by)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by `order`. Each map task shuffles only one row per key."""
    return _select_row_per_key(df, keys, order, min_by)


def get_latest_parsed(contracts: DataFrame, *columns: str) -> DataFrame:
    """Return each address with the given columns from its row with the highest `state_id`."""
    states = contracts.select("address", "state_id", *columns)
    return last_per_key(states, ["address"], ["state_id"]).drop("state_id")


def filter_to_max(df: DataFrame, column: str) -> DataFrame:
    """Keep the rows where `column` equals its maximum, such as a history table's latest build."""
    max_value = df.agg(F.max(column)).scalar()
    return df.filter(col(column) == max_value)


@dataclass(frozen=True)
class KeyCheckResult:
    """The valid and conflicting rows found by a unique key check.

    `rows` holds the keys with exactly one distinct row. `conflicts` lists the remaining keys as
    (key, one_row, another_row), with two differing rows as JSON. `rivals` holds all distinct rows
    for those keys. Reading `rivals` recomputes the input, so materialize the input if you use it.
    """

    rows: DataFrame
    conflicts: DataFrame
    rivals: DataFrame


def check_unique_key(df: DataFrame, key: str) -> KeyCheckResult:
    """Drop exact duplicates and separate out keys with conflicting rows in a single aggregation."""
    value_columns = [name for name in df.columns if name != key]
    min_max_rows = df.groupBy(key).agg(
        F.min(struct(*value_columns)).alias("_least"),
        F.max(struct(*value_columns)).alias("_greatest"),
    )
    conflicting_json = when(col("_least") != col("_greatest"), to_json("_greatest"))
    checked = materialize(
        min_max_rows.select(key, "_least.*", conflicting_json.alias("another_row"))
    )
    conflicting_rows = checked.filter(col("another_row").isNotNull())
    conflicts = conflicting_rows.select(
        col(key).cast("string").alias("key"),
        to_json(struct(*value_columns)).alias("one_row"),
        "another_row",
    )
    return KeyCheckResult(
        checked.filter(col("another_row").isNull()).select(*df.columns),
        conflicts,
        rivals=bloom_join(
            df, conflicting_rows.select(key), [key], "left_semi"
        ).distinct(),
    )


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregate: Callable[[Column, Column], Column],
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in keys]
    deduplicated = df.groupBy(*keys).agg(
        aggregate(struct(*value_columns), struct(*order)).alias("_row")
    )
    return deduplicated.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )
