import hashlib
import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType

from tests.records import micros
from tests.support import assert_same_rows, collect_column
from tripmart.functions.arithmetic import (
    safe_add,
    safe_divide,
    safe_subtract,
    width_bucket,
)
from tripmart.functions.conversion import convert, convert_to_micros
from tripmart.functions.geo import haversine_distance
from tripmart.functions.keys import surrogate_key
from tripmart.functions.times import (
    from_epoch_micros,
    start_of_day,
    period_start,
    to_epoch_micros,
)
from tripmart.functions.urls import url_host, url_parameter, url_path
from tripmart.identifiers import slugify


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


@pytest.fixture
def assert_maps(frame):
    """Return a helper that asserts an expression over column `x` maps each key of `cases` to its value."""

    def check(data_type, expression, cases):
        assert_same_rows(
            frame(f"x {data_type}", *cases).select("x", expression), cases.items()
        )

    return check


def test_safe_add_and_subtract_treat_null_as_zero(frame):
    df = frame("a int, b int, c int", (7, None, 3), (None, None, 2), (None, None, None))
    assert collect_column(df, safe_add(["a", "b", "c"])) == [10, 2, 0]
    assert collect_column(df, safe_subtract(["a", "b", "c"])) == [4, -2, 0]


@pytest.mark.parametrize("function", [safe_add, safe_subtract, surrogate_key])
@pytest.mark.parametrize("fields", [[], "fare"])
def test_fields_must_be_non_empty_list(function, fields):
    with pytest.raises(ValueError, match="list"):
        function(fields)


def test_safe_divide_returns_null_for_zero_divisor_or_null_operand(frame):
    df = frame(
        "a double, b double", (9, 2), (0, 4), (1, 0), (1, -0.0), (None, 1), (1, None)
    )
    assert collect_column(df, safe_divide("a", "b")) == [4.5, 0, None, None, None, None]


def test_width_bucket_assigns_boundary_values_to_upper_bucket(assert_maps):
    cases = {
        2.99: 0,
        3.0: 1,
        7.99: 1,
        8.0: 2,
        102.99: 20,
        103.0: 21,
        math.inf: 21,
        math.nan: None,
        None: None,
    }
    assert_maps("double", width_bucket("x", 3.0, 103.0, 20), cases)
    with pytest.raises(ValueError):
        width_bucket("x", 0, 1, 0)


def test_surrogate_key_distinguishes_null_from_empty_string_by_default(frame):
    df = frame("a bigint, b string", (1, "é"), (1, ""), (1, None))
    assert collect_column(df, surrogate_key(["a", "b"])) == [
        md5("1-é"),
        md5("1-"),
        md5("1-_surrogate_key_null_"),
    ]
    assert collect_column(df, surrogate_key(["a", "b"], null_marker="")) == [
        md5("1-é"),
        md5("1-"),
        md5("1-"),
    ]


def test_haversine_distance(frame):
    coordinates = [
        (0, 0, 0, 90),
        (44, -31, 44, -31),
        (30, 10, -30, -170),
        (0, 0, math.inf, 0),
        (0, None, 0, 0),
    ]
    df = frame("a double, b double, c double, d double", *coordinates)
    quarter_circle = math.pi * 3961 / 2
    assert collect_column(df, haversine_distance(*"abcd")) == pytest.approx(
        [quarter_circle, 0, 2 * quarter_circle, None, None]
    )
    assert collect_column(df, haversine_distance(*"cdab", unit="km"))[
        0
    ] == pytest.approx(quarter_circle * 1.60934)
    with pytest.raises(ValueError, match="unit"):
        haversine_distance(*"abcd", unit="m")


def test_url_host(assert_maps):
    cases = {
        "https://a.example/p?q": "a.example",
        "android-app://app.example": "app.example",
        "a.example:81?x": "a.example:81",
        "HTTPS://a.example": "HTTPS:",
        "": "",
        None: None,
    }
    assert_maps("string", url_host("x"), cases)


def test_url_path(assert_maps):
    cases = {
        "https://a.example/p/q/?x=1": "p/q/",
        "a.example/p#top": "p#top",
        "a.example?x": "",
        "a.example?next=/deals": "deals",
        "a.example": "a.example",
        None: None,
    }
    assert_maps("string", url_path("x"), cases)


def test_url_parameter(assert_maps):
    cases = {
        "?source=a%20b&c=d": "a%20b",
        "?utm_source=a#f": "a#f",
        "?source=&source=b": None,
        "?x=1": None,
    }
    assert_maps("string", url_parameter("x", "source"), cases)


def test_time_functions_ignore_session_time_zone_even_in_dst_gap(frame):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime.max,
    ]
    df = frame(
        "moment timestamp_ntz, raw bigint", *((ts, micros(ts)) for ts in timestamps)
    )
    assert collect_column(df, from_epoch_micros("raw")) == timestamps
    assert collect_column(df, to_epoch_micros("moment")) == [
        micros(ts) for ts in timestamps
    ]
    assert collect_column(df, start_of_day("moment")) == [
        datetime(ts.year, ts.month, ts.day) for ts in timestamps
    ]


def test_period_start_truncates_to_day_monday_or_first_of_month(frame):
    sunday_df = frame("x timestamp_ntz", datetime(2024, 3, 10, 23, 59))
    start_dates = [
        collect_column(sunday_df, period_start("x", grain))[0]
        for grain in ("day", "week", "month")
    ]
    assert start_dates == [date(2024, 3, 10), date(2024, 3, 4), date(2024, 3, 1)]
    with pytest.raises(ValueError, match="grain"):
        period_start("x", "hour")


def test_string_to_long_accepts_only_plain_decimal_notation(assert_maps):
    valid = {
        " 7 ": 7,
        "007": 7,
        "2.0": 2,
        "2.5": 3,
        "-2.5": -3,
        "2.49": 2,
        "9007199254740993": 2**53 + 1,
    }
    invalid = [
        "",
        "n/a",
        "+2",
        "2.",
        ".5",
        "1e3",
        "12,50",
        "１２",
        "\t2",
        "2\n",
        "9223372036854775807.5",
        None,
    ]
    assert_maps(
        "string",
        convert(F.col("x"), StringType(), LongType()),
        valid | dict.fromkeys(invalid),
    )


def test_double_to_long_rounds_half_away_from_zero_when_in_range(assert_maps):
    cases = {
        0.5: 1,
        -0.5: -1,
        0.49999999999999994: 0,
        -(2.0**63): -(2**63),
        2.0**63: None,
        math.nan: None,
    }
    assert_maps("double", convert(F.col("x"), DoubleType(), LongType()), cases)


def test_timestamp_strings_must_be_valid_and_match_exact_format(assert_maps):
    invalid = [
        "2024-02-30 10:00:00",
        "2024-01-08 24:00:00",
        "2024-01-08T08:00:00",
        "2024-1-8 08:00:00",
        "17",
    ]
    cases = {" 2024-03-10 02:30:00 ": micros("2024-03-10 02:30:00")} | dict.fromkeys(
        invalid
    )
    assert_maps("string", convert_to_micros(F.col("x"), StringType()), cases)


@pytest.mark.parametrize(
    ("text", "name"),
    [
        ("Plug-in  Hybrid", "plug_in_hybrid"),
        ("rider's", "riders"),
        ("4x4 é", "_4x4_"),
        ("", ""),
    ],
)
def test_slugify(text, name):
    assert slugify(text) == name
