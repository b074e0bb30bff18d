"""Edge-case tests for column functions."""

from datetime import UTC, date, datetime, timedelta, timezone
from fractions import Fraction
from itertools import product

from pyspark.sql.functions import col, lit

from ledgermart.functions import amounts, payloads, text, times
from tests.support import make_df, to_records


def values(df, column) -> list:
    return [row["value"] for row in to_records(df.select(column.alias("value")))]


def parse_bodies(spark, bodies: list):
    df = make_df(spark, "body string", zip(bodies))
    return df.withColumn("document", payloads.parse_json_strict("body"))


def test_nano_to_whole_ton_rounds_once_half_away_from_zero(spark):
    nano_amounts = [
        499_999_999,
        500_000_000,
        -500_000_000,
        2_500_000_000,
        10**30 + 500_000_000,
        None,
    ]
    df = make_df(spark, "nano decimal(38,0)", zip(nano_amounts))
    assert values(df, amounts.nano_to_whole_ton("nano")) == [
        0,
        1,
        -1,
        3,
        10**21 + 1,
        None,
    ]


def test_divide_and_round_is_exact_beyond_double_precision(spark):
    cases = list(
        product(
            [-7, -5, -1, 0, 1, 3, 5, 10**25 + 1, 10**25 + 3], [-2, 2, 3, 2 * 10**25]
        )
    )
    df = make_df(spark, "a decimal(38,0), b decimal(38,0)", cases)
    exact_ratios = [Fraction(a, b) for a, b in cases]
    expected_half_up = [int(x + Fraction(1 if x > 0 else -1, 2)) for x in exact_ratios]
    assert values(df, amounts.divide_and_round(df.a, df.b)) == expected_half_up
    assert values(df, amounts.divide_and_round(df.a, df.b, True)) == list(
        map(round, exact_ratios)
    )


def test_percent_change_rounds_half_even_and_requires_positive_base(spark):
    cases = [(201, 200), (203, 200), (199, 200), (5, 0), (5, -1), (5, None), (None, 5)]
    df = make_df(spark, "now bigint, before bigint", cases)
    for integer_inputs in (True, False):
        pct_change = amounts.percent_change(df.now, df.before, integer_inputs)
        assert values(df, pct_change) == [0, 2, 0, None, None, None, None]


def test_price_per_token_scales_by_decimals(spark):
    df = make_df(spark, "decimals int", zip([None, 9, 6, 18]))
    assert values(df, amounts.price_per_token(lit(2.0), "decimals")) == [
        2,
        2,
        0.002,
        2e9,
    ]


def test_periods_use_utc_regardless_of_session_timezone(spark):
    late_sunday = datetime(2024, 1, 28, 23, 59, 59, 999_999, UTC)
    df = make_df(spark, "at timestamp", [(late_sunday,)])
    assert values(df, times.utc_date("at")) == [date(2024, 1, 28)]
    assert values(df, times.week_start("at")) == [date(2024, 1, 22)]
    hour_start = times.period_start("at", times.HOUR)
    assert values(df, hour_start) == [datetime(2024, 1, 28, 23, tzinfo=UTC)]


def test_age_seconds_rounds_half_away_from_zero_in_any_timezone(spark):
    noon = datetime(2024, 1, 1, 12, tzinfo=UTC)
    df = make_df(
        spark,
        "at timestamp",
        [(noon - timedelta(seconds=s),) for s in (2.5, -2.5, 0.4)],
    )
    for as_of in (
        noon.replace(tzinfo=None),
        noon.astimezone(timezone(timedelta(hours=9))),
    ):
        assert values(df, times.age_seconds("at", as_of)) == [3, -3, 0]


def test_json_accessors_respect_field_types(spark):
    literals = [
        "7",
        '"7"',
        "7.0",
        "7e0",
        '"7e0"',
        "true",
        '"true"',
        "1e999",
        '"NaN"',
        "9" * 30,
    ]
    df = parse_bodies(spark, [f'{{"x": {literal}}}' for literal in literals])

    def collect_parsed(column) -> dict:
        return {
            literal: value
            for literal, value in zip(literals, values(df, column))
            if value
        }

    numbers = {"7": 7, "7.0": 7, "7e0": 7, "9" * 30: 1e30}
    assert collect_parsed(payloads.get_json_number("document", "$.x")) == numbers
    assert collect_parsed(payloads.get_json_decimal("document", "$.x")) == {
        **numbers,
        '"7"': 7,
        '"7e0"': 7,
    }
    integers = collect_parsed(payloads.get_json_integer("document", "body", "$.x"))
    assert integers == {"7": 7, "9" * 30: 10**30 - 1}
    assert collect_parsed(payloads.is_json_true("document", "$.x")) == {"true": True}
    strings = collect_parsed(payloads.get_json_string("document", "$.x"))
    assert list(strings.values()) == ["7", "7e0", "true", "NaN"]


def test_parse_json_strict_requires_single_complete_value(spark):
    # Synthetic, deliberately malformed response bodies.
    bodies = [
        None,
        "",
        "{",
        "[{}",
        "{} x",
        "{},{}",
        "{}]",
        "{'a': 1}",
        '{"a": NaN}',
        "<html>",
    ]
    bodies += ["{},0] <html>", '{},"seal"]', "{},{}]"]
    df = parse_bodies(spark, [*bodies, " {}\n"])
    assert values(df, col("document").isNotNull()) == [False] * len(bodies) + [True]


def test_fill_template_renders_nulls_and_inserts_values_verbatim(spark):
    df = make_df(spark, "a string, b decimal(38,0)", [("{b}%s", 10**25), (None, None)])
    rendered = values(df, text.fill_template("<{a}|{b}>"))
    assert rendered == [f"<{{b}}%s|{10**25}>", "<None|None>"]


def test_normalize_symbol_ignores_formatting_but_preserves_accents_and_script(spark):
    symbols = ["U S-D", "ＵＳＤ", "u\u200bsd", "ÜSD", "ТОН", "$", None]
    normalized = values(
        make_df(spark, "symbol string", zip(symbols)), text.normalize_symbol("symbol")
    )
    assert normalized == ["usd", "usd", "usd", "üsd", "тон", "", None]
