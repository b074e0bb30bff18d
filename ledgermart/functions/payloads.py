"""Strictly typed field extraction from JSON responses.

`from_json` coerces quoted numbers to numbers and numbers to strings. These functions parse into
Spark's VARIANT type instead, which preserves JSON types, and return null on a type mismatch.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    get,
    get_json_object,
    lit,
    schema_of_variant,
    sha2,
    size,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from ledgermart.functions.amounts import AMOUNT

_DECIMAL_NUMBER = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_INTEGER = r"\A-?[0-9]+\z"


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate object keys, which are valid JSON. The last value for a key is used.

    This is set on the session because Spark has no per-expression option for it.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_json_strict(body: Column | str) -> Column:
    """Parse `body` as a VARIANT, returning null unless it contains exactly one JSON value.

    Spark's parser ignores trailing content, so the body is wrapped in a two-element array with a
    sentinel. The sentinel is the body's own hash, which it cannot forge to close the array early.
    """
    sentinel = sha2(body, 256)
    wrapped = concat(lit("["), body, lit(',"'), sentinel, lit('"]'))

    def unwrap(arr: Column) -> Column:
        return when(
            (size(arr) == 2) & (_get_json_text(get(arr, 1), "$") == sentinel),
            get(arr, 0),
        )

    return transform(array(get_json_array(try_parse_json(wrapped), "$")), unwrap)[0]


def get_json_array(document: Column | str, path: str) -> Column:
    """Extract the JSON array at `path` as an array of VARIANT values."""
    return try_variant_get(document, path, "array<variant>")


def get_json_string(document: Column | str, path: str) -> Column:
    """Extract the JSON string at `path`, returning null for any other type."""
    return when(
        _get_json_type(document, path) == "STRING", _get_json_text(document, path)
    )


def is_json_true(document: Column | str, path: str) -> Column:
    """Check whether the value at `path` is the JSON literal `true`. Never returns null."""
    is_boolean = _get_json_type(document, path) == "BOOLEAN"
    return (is_boolean & (_get_json_text(document, path) == "true")).eqNullSafe(True)


def get_json_decimal(document: Column | str, path: str) -> Column:
    """Extract a finite decimal number, quoted or unquoted, as a double."""
    text = _get_json_text(document, path)
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_NUMBER) & (F.abs(number) < float("inf")), number)


def get_json_number(document: Column | str, path: str) -> Column:
    """Extract a finite, unquoted JSON number as a double."""
    return when(
        _get_json_type(document, path) != "STRING", get_json_decimal(document, path)
    )


def get_json_integer(document: Column | str, body: Column | str, path: str) -> Column:
    """Extract a JSON integer as an exact amount. Needs the raw `body` to distinguish 5.0 from 5."""
    text = get_json_object(body, path)
    is_integer = (_get_json_type(document, path) != "STRING") & text.rlike(_INTEGER)
    return when(is_integer, text.try_cast(AMOUNT))


def _get_json_text(document: Column | str, path: str) -> Column:
    return try_variant_get(document, path, "string")


def _get_json_type(document: Column | str, path: str) -> Column:
    return schema_of_variant(try_variant_get(document, path, "variant"))
