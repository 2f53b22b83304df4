"""Tests for rounding, timestamp arithmetic and text formatting."""

import math
from datetime import UTC, date, datetime, timedelta
from fractions import Fraction

from pyspark.sql.functions import array

from stagewise.functions import columns, rounding, text, times
from stagewise.schemas import DOUBLE, LONG, TEXT, TIMESTAMP_NTZ, build_schema
from stagewise.sources.tables import create_literal_df


def evaluate_expression(spark, expression, rows, **column_types):
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        value
        for (value,) in create_literal_df(spark, rows, build_schema(**column_types))
        .select(expression)
        .collect()
    ]


def round_half_away_from_zero(ratio):
    return math.floor(abs(ratio) + Fraction(1, 2)) * (-1 if ratio < 0 else 1)


def test_ratios_are_rounded_half_away_from_zero(spark):
    pairs = [(n, d) for n in range(-40, 41) for d in (1, 2, 3, 7, 10, 36)]
    actual = evaluate_expression(
        spark, rounding.divide_rounded("n", "d"), [*pairs, (5, 0)], n=LONG, d=LONG
    )
    assert actual == [
        *(round_half_away_from_zero(Fraction(n, d)) for n, d in pairs),
        None,
    ]


def test_hours_between_is_exact_at_rounding_boundaries(spark):
    start = datetime(2024, 3, 10, 1, 30)
    gaps_micros = [
        sign * (18_000_000 * step + offset)
        for sign in (1, -1)
        for step in range(0, 600)
        for offset in (-1, 0, 1)
    ]
    rows = [(start, start + timedelta(microseconds=gap)) for gap in gaps_micros]
    actual = evaluate_expression(
        spark, times.hours_between("a", "b"), rows, a=TIMESTAMP_NTZ, b=TIMESTAMP_NTZ
    )
    assert actual == [
        round_half_away_from_zero(Fraction(gap, 36_000_000)) / 100
        for gap in gaps_micros
    ]


def test_time_functions_ignore_session_timezone_dst(spark):
    dst_gap_timestamp = times.moment(datetime(2024, 3, 10, 2, 30, 0, 250_000))
    actual_df = spark.range(1).select(
        times.micros_between(
            times.moment(datetime(2024, 3, 10, 1, 30)), dst_gap_timestamp
        ),
        times.hour_start(dst_gap_timestamp),
        times.add_hours(dst_gap_timestamp, 1.5),
        times.week_start(dst_gap_timestamp),
        times.to_year_month(dst_gap_timestamp),
    )
    expected = (
        3_600_250_000,
        datetime(2024, 3, 10, 2),
        datetime(2024, 3, 10, 4, 0, 0, 250_000),
    )
    assert tuple(actual_df.first()) == (*expected, date(2024, 3, 4), "2024-03")


def test_report_timestamp_is_in_utc(spark):
    timestamp = datetime.fromisoformat(
        spark.range(1).select(times.utc_now_iso()).first()[0]
    )
    assert abs(datetime.now(UTC) - timestamp) < timedelta(minutes=5)


def test_round_to_tenth(spark):
    actual = evaluate_expression(
        spark,
        rounding.round_to_tenth("x"),
        [0.15, 0.25, -0.35, 1.04, math.nan, None],
        x=DOUBLE,
    )
    assert actual == [0.2, 0.3, -0.4, 1.0, None, None]


def test_listed_values_sort_before_unlisted_values_and_nulls(spark):
    assert evaluate_expression(
        spark, columns.ordinal_sort_key("x", ["b", "a"]), ["b", "a", "B", None], x=TEXT
    ) == [0, 1, 2, 3]


def test_formats_and_parses_order_ids(spark):
    assert evaluate_expression(
        spark, text.format_order_id("n"), [7, 123_456], n=LONG
    ) == ["ORD-00007", "ORD-123456"]
    ids = ["ORD-0000007", "ORD-7\n", "ord-7", "ORD-", "ORD-٧", f"ORD-{'9' * 19}"]
    assert evaluate_expression(spark, text.parse_order_number("x"), ids, x=TEXT) == [
        7,
        None,
        None,
        None,
        None,
        None,
    ]


def test_formats_display_labels(spark):
    labels = array(
        text.format_count("n"),
        text.format_percent("n", "d"),
        text.format_mean_hours("n", "d"),
    )
    actual = evaluate_expression(
        spark, labels, [(1_234_550, 1), (1, 16), (0, 0)], n=LONG, d=LONG
    )
    assert actual == [
        ["1,234,550", "123455000.0%", "12346 hrs"],
        ["1", "6.3%", "0 hrs"],
        ["0", None, None],
    ]
