"""Helpers for creating and unioning DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit, struct, to_json, xxhash64
from pyspark.sql.types import StructType

from ledgermart.functions.amounts import to_column


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_variants(*variants: Mapping[str, Column | str]) -> Column:
    """Return a generator column emitting one row per variant, avoiding a union and a rescan."""
    structs = [
        struct(*(to_column(value).alias(name) for name, value in variant.items()))
        for variant in variants
    ]
    return inline(array(*structs))


def with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Pass rows unchanged through a generator to block predicate pushdown.

    The optimizer inlines the expressions a filter references when pushing it down, which would
    re-evaluate an expensive expression, such as JSON parsing, for every reference.
    """
    return df.select(inline(array(struct(*df.columns))))


def literal_rows(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a small literal DataFrame. Unlike `createDataFrame`, this needs no Python workers."""
    structs = array(*(struct(*map(lit, row)) for row in rows))
    single_row = spark.range(1, numPartitions=1)
    return single_row.select(inline(structs.cast(f"array<struct<{schema}>>")))


def checksum(df: DataFrame) -> str:
    """Compute an order-independent checksum of the DataFrame's rows."""
    (hash_sum,) = df.agg(
        F.sum(xxhash64(to_json(struct("*"))).cast("decimal(38,0)"))
    ).first()
    return str(hash_sum)


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).limit(0)
