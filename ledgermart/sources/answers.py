"""Parsing and validation of raw external service responses landed in `http_responses`."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, when

from ledgermart.functions.payloads import allow_duplicate_json_keys, parse_json_strict
from ledgermart.relational.frames import with_pushdown_barrier

RESPONSE_METADATA_COLUMNS = ["response_id", "source", "fetch_time", "request"]


def parse_response_fields(
    responses_df: DataFrame,
    source: str,
    fields: Mapping[str, Column],
    **error_conditions: Column
) -> DataFrame:
    """Parse one source's responses, replacing the body with `fields` and a `problem` column.

    `fields` are expressions over `body` and its parsed `document`; `error_conditions` are
    predicates on those fields. `problem` is `no_body`, `not_json`, the name of the first matching
    condition, or null for a valid response.
    """
    allow_duplicate_json_keys(responses_df.sparkSession)
    parsed_df = responses_df.filter(col("source") == source).select(
        *RESPONSE_METADATA_COLUMNS,
        "state_id",
        "body",
        parse_json_strict("body").alias("document")
    )
    parse_error = when(isnull("body"), "no_body").when(isnull("document"), "not_json")
    extracted_df = with_pushdown_barrier(parsed_df).withColumns(
        {**fields, "problem": parse_error}
    )
    validation_errors = (
        when(condition, name) for name, condition in error_conditions.items()
    )
    return with_pushdown_barrier(extracted_df.drop("body", "document")).withColumn(
        "problem", coalesce("problem", *validation_errors)
    )


def filter_valid_responses(df: DataFrame) -> DataFrame:
    """Return the responses whose `problem` is null."""
    return df.filter(col("problem").isNull())


def report_invalid_responses(df: DataFrame) -> DataFrame:
    """Return one report row per invalid response and `problem`."""
    return (
        df.filter(col("problem").isNotNull())
        .select(*RESPONSE_METADATA_COLUMNS, "problem")
        .distinct()
    )
