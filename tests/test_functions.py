"""Column expressions: label cleaning, null tokens and parsing."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart.functions import calendar, labels, parsing


def _apply(spark, values, expr, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_label_examples(spark):
    values = ["e-wallet", "men's wear", " saltmarsh ", "a1b", "o'neil", "\tcash", "  ", "São PAULO", "two  spaces", None]
    assert _apply(spark, values, labels.clean_label) == [
        "E-Wallet", "Men'S Wear", "Saltmarsh", "A1B", "O'Neil", "Cash", "", "São Paulo", "Two  Spaces", None,
    ]


def test_clean_label_strips_unicode_spaces(spark):
    assert _apply(spark, [" Ø ", "\x1cx\x85"], labels.clean_label) == ["Ø", "X"]


ASCII_TEXT = st.text(alphabet=st.sampled_from(list("abcXYZ01 '-.,&\t\n\r\x0b\x0c\x1c\x1f")), max_size=12)


@settings(max_examples=5, deadline=None)
@given(st.lists(ASCII_TEXT, min_size=20, max_size=60))
def test_clean_label_matches_python_title_strip(spark, values):
    cleaned = _apply(spark, values, labels.clean_label)
    assert cleaned == [v.title().strip() for v in values]
    assert _apply(spark, cleaned, labels.clean_label) == cleaned


def test_null_tokens_are_exact(spark):
    values = ["", "NA", "N/A", "null", "None", " NA", "na", "#N/A", "x"]
    assert _apply(spark, values, parsing.null_if_token) == [None, None, None, None, "None", " NA", "na", None, "x"]


def test_parse_numbers(spark):
    assert _apply(spark, ["1.50", "-3", "12,50", "abc", "1.2.3", "1e5", " 5", "7."], parsing.parse_decimal) == [
        Decimal("1.5000000000"), Decimal("-3.0000000000"), None, None, None, None, None, None,
    ]
    assert _apply(spark, ["7", "7.0", "7.5", "seven", "+2"], parsing.parse_whole) == [7, 7, None, None, 2]


def test_parse_dates(spark):
    assert _apply(spark, ["1/5/2019", "2019-01-05", "2/30/2019", "2019-2-3", "5/1/19", "x"], parsing.parse_date) == [
        dt.date(2019, 1, 5), dt.date(2019, 1, 5), None, dt.date(2019, 2, 3), None, None,
    ]


def test_parse_times(spark):
    values = ["5:59:59 AM", "12:00:00 PM", "12:00:00 AM", "5:00 PM", "11:59", "10:00:00.5", "10:00:00.000",
              "25:00:00", "13:00 PM", "9:60", "7:05 am"]
    assert _apply(spark, values, parsing.parse_time) == [
        "05:59:59", "12:00:00", "00:00:00", "17:00:00", "11:59:00", "10:00:00.5", "10:00:00",
        None, None, None, "07:05:00",
    ]


def test_time_bucket_boundaries(spark):
    hours = [None, 0, 5, 6, 11, 12, 16, 17, 20, 21, 23]
    assert _apply(spark, hours, calendar.time_bucket, "v int") == [
        "Unknown", "Night", "Night", "Morning", "Morning", "Afternoon", "Afternoon", "Evening", "Evening", "Night", "Night",
    ]


def test_weekday_is_full_english_name(spark):
    assert _apply(spark, [dt.date(2024, 1, 1), dt.date(2024, 1, 7)], calendar.weekday_name, "v date") == ["Monday", "Sunday"]
