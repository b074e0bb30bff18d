"""Message templating and symbol normalization."""

from string import Formatter

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    lower,
    octet_length,
    pandas_udf,
    regexp_replace,
    when,
)

from ledgermart.functions.amounts import to_column


def fill_template(template: str) -> Column:
    """Replace each `{column}` placeholder with the column's value, rendering null as 'None'."""
    parts = []
    for literal, column, _, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if column:
            parts.append(coalesce(col(column).cast("string"), lit("None")))
    return concat(*parts)


def normalize_symbol(symbol: Column | str) -> Column:
    """Normalize a symbol to Unicode NFKC, lowercase it and strip non-alphanumeric characters.

    Spark has no built-in Unicode normalization, so that step uses a pandas UDF, which receives
    only non-ASCII symbols. The UDF is nested so that it is serialized by value and executors do
    not need this package installed.
    """

    @pandas_udf("string")
    def normalize_nfkc(symbols: pd.Series) -> pd.Series:
        return symbols.astype("string").str.normalize("NFKC")

    non_ascii_symbol = when(octet_length(symbol) > length(symbol), to_column(symbol))
    lowercased = lower(coalesce(normalize_nfkc(non_ascii_symbol), symbol))
    return regexp_replace(lowercased, r"[^\p{L}\p{N}]", "")
