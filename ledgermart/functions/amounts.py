"""Arithmetic on token amounts, which are integers that can exceed 64 bits."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    greatest,
    least,
    lit,
    signum,
    try_divide,
    try_mod,
    when,
)

from ledgermart.constants import COIN_DECIMALS, NANO

AMOUNT = "decimal(38,0)"


def to_column(value: Column | str) -> Column:
    """Return a Column from either a Column or a column name, as Spark's built-in functions do."""
    return col(value) if isinstance(value, str) else value


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum `value` over the rows matching `where`, returning 0 if there are no non-null values."""
    return coalesce_zero(
        F.sum(value if where is None else when(where, to_column(value)))
    )


def clamp(value: Column, low: Column, high: Column) -> Column:
    """Clamp `value` to the range [low, high]."""
    return least(greatest(value, low), high)


def nano_to_whole_ton(nano_amount: Column | str) -> Column:
    """Convert nanotons to whole TON, rounding half away from zero.

    Rounding happens before division because Spark limits the decimal quotient to a scale of 6,
    which would double-round 0.4999999 to 0.5 and then to 1.
    """
    return (F.round(nano_amount, -COIN_DECIMALS) / NANO).cast(AMOUNT)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide in double precision, returning null if the denominator is zero."""
    return try_divide(
        to_column(numerator).cast("double"), to_column(denominator).cast("double")
    )


def divide_and_round(
    numerator: Column, denominator: Column, half_even: bool = False
) -> Column:
    """Divide two integers and round the exact quotient to the nearest integer.

    Ties round away from zero, or to even if `half_even` is set. Returns null if the denominator
    is zero.
    """
    numerator = numerator.cast(AMOUNT)
    denominator = denominator.cast(AMOUNT)
    remainder = try_mod(numerator, denominator)
    truncated = try_divide(numerator - remainder, denominator).cast(AMOUNT)
    midpoint_diff = F.abs(remainder) * 2 - F.abs(denominator)
    round_away_on_tie = truncated % 2 != 0 if half_even else lit(True)
    round_away = (midpoint_diff > 0) | ((midpoint_diff == 0) & round_away_on_tie)
    sign = (signum(numerator) * signum(denominator)).cast("int")
    return (truncated + when(round_away, sign).otherwise(0)).cast(AMOUNT)


def percent_change(latest: Column, previous: Column, is_integral: bool) -> Column:
    """Return the integer percent change, rounded half to even; null unless `previous` > 0."""
    if is_integral:
        percent = divide_and_round(
            100 * (latest.cast(AMOUNT) - previous), previous, half_even=True
        )
    else:
        percent = bround(try_divide(100 * (latest - previous), previous))
    return when(previous > 0, percent.try_cast("bigint"))


def price_per_token(price_raw: Column | str, decimals: Column | str) -> Column:
    """Convert nanotons per base unit to TON per token. Null decimals default to `COIN_DECIMALS`."""
    exponent = coalesce(decimals, lit(COIN_DECIMALS)) - COIN_DECIMALS
    return to_column(price_raw) * F.pow(lit(10.0), exponent)
