"""Tests for each data quality check, with passing and failing rows."""

import math
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_rows, collect_column
from tripmart.functions.times import from_epoch_micros
from tripmart.quality import comparisons, groups, keys, rows, sequences


def score(result_df, agg_expr):
    return result_df.agg(F.expr(agg_expr)).first()[0]


def test_not_null(frame):
    assert collect_column(
        rows.not_null(frame("id int, v int", (1, 0), (2, None)), "v"), "id"
    ) == [2]


@pytest.mark.parametrize(
    ("bounds", "failing"),
    [
        ({"low": 0, "high": "cap"}, [1, 4, 6]),
        ({"low": 0, "high": "cap", "inclusive": False}, [1, 2, 3, 4, 6]),
        ({"low": 0}, [1]),
        ({"high": 5}, [4, 6, 7]),
        ({}, []),
    ],
)
def test_accepted_range(frame, bounds, failing):
    values = [
        (1, -1, None),
        (2, 0, 5),
        (3, 5, 5),
        (4, 6, 5),
        (5, None, 5),
        (6, math.nan, 5),
        (7, 9, None),
    ]
    assert (
        collect_column(
            rows.accepted_range(
                frame("id int, v double, cap int", *values), "v", **bounds
            ),
            "id",
        )
        == failing
    )


def test_expression_is_true_passes_null_results(frame):
    df = frame("a int, b int", (1, 1), (1, 2), (None, 2))
    assert collect_rows(rows.expression_is_true(df, "a = b")) == [(1, 2)]
    assert collect_rows(rows.expression_is_true(df, "> 1", column="b")) == [(1, 1)]


def test_not_empty_string_trims_spaces_only(frame):
    df = frame("v string", "", "  ", "\t", "\u00a0", " a", None)
    assert collect_column(rows.not_empty_string(df, "v"), "v") == ["", "  "]
    assert collect_column(rows.not_empty_string(df, "v", trim=False), "v") == [""]


def test_duplicate_nulls_pass_unique_but_fail_unique_combination(frame):
    df = frame("a int, b int", (1, 1), (1, 2), (2, 1), (None, None), (None, None))
    assert collect_rows(keys.unique(df, "a")) == [(1, 2)]
    assert collect_rows(keys.unique_combination(df, ["a", "b"])) == [(None, None)]


def test_accepted_and_not_accepted_values(frame):
    df = frame("v int", 1, 6, 6, 7, None)
    assert_same_rows(keys.accepted_values(df, "v", [1, 2, None]), [(6, 2), (7, 1)])
    assert collect_rows(keys.accepted_values(df, "v", [1, 6, 7])) == []
    assert collect_rows(keys.not_accepted_values(df, "v", [6, 99])) == [(6,)]


def test_relationships_filters_both_sides_and_keeps_duplicates(frame):
    child_df = frame(
        "cab int, done boolean",
        (1, True),
        (2, True),
        (2, True),
        (3, False),
        (None, True),
    )
    parent_df = frame(
        "id int, active boolean", (1, True), (1, True), (2, False), (None, True)
    )
    assert collect_rows(
        keys.relationships(child_df, "cab", parent_df, "id", "done", "active")
    ) == [(2, None), (2, None)]
    assert collect_rows(keys.relationships(child_df, "cab", parent_df, "id")) == [
        (3, None)
    ]


@pytest.fixture
def grouped(frame):
    return frame(
        "g string, v int", ("a", 0), ("a", None), ("b", 1), ("b", 2), (None, None)
    )


def test_at_least_one(grouped):
    assert collect_rows(groups.at_least_one(grouped, "v", ["g"])) == [(None, 0)]
    assert collect_rows(groups.at_least_one(grouped, "v")) == []
    assert collect_rows(groups.at_least_one(grouped.limit(0), "v")) == [(0,)]


def test_not_constant(grouped):
    assert collect_rows(groups.not_constant(grouped, "v", ["g"])) == [("a", 1)]
    assert collect_rows(groups.not_constant(grouped, "v")) == []


def test_not_null_proportion_has_inclusive_bounds(grouped):
    assert collect_rows(
        groups.not_null_proportion(grouped, "v", 0.5, group_by=["g"])
    ) == [(None, 0.0)]
    assert collect_rows(groups.not_null_proportion(grouped, "v", 0, at_most=0.5)) == [
        (0.6,)
    ]
    assert collect_rows(groups.not_null_proportion(grouped.limit(0), "v", 0.5)) == []


def test_recency(frame):
    cutoff = datetime(2025, 6, 1, 22)
    latest = [
        ("on time", cutoff),
        ("hour", cutoff - timedelta(hours=1)),
        ("day", cutoff - timedelta(1)),
        ("never", None),
    ]
    df = frame("g string, at timestamp_ntz", *latest)

    def get_stale_groups(**kwargs):
        return sorted(
            collect_column(
                groups.recency(df, "at", "day", 30, group_by=["g"], **kwargs), "g"
            )
        )

    assert get_stale_groups(as_of="2025-07-01 22:00:00") == ["day", "hour"]
    assert get_stale_groups(as_of="2025-07-01 22:00:00", ignore_time=True) == ["day"]
    assert get_stale_groups() == ["day", "hour", "on time"]


@pytest.fixture
def sides(frame):
    return frame("g int", 1, 1, 1, 2, 3, None), frame("g int", 1, 2, 4, 4, None)


def test_equal_rowcount_scores_only_matched_groups_unless_strict(sides):
    result_df = comparisons.equal_rowcount(*sides, ["g"])
    matched = [(1, 1, 3, 1, 2), (2, 2, 1, 1, 0)]
    unmatched = [(3, None, 1, None, None), (None, 4, None, 2, None)]
    assert_same_rows(
        result_df,
        [
            *matched,
            *unmatched,
            (None, None, 1, None, None),
            (None, None, None, 1, None),
        ],
    )
    assert score(result_df, comparisons.EQUAL_ROWCOUNT_SCORE) == 2
    assert (
        score(
            comparisons.equal_rowcount(*sides, ["g"], strict=True),
            comparisons.EQUAL_ROWCOUNT_SCORE,
        )
        == 5
    )
    assert collect_rows(comparisons.equal_rowcount(*sides)) == [(6, 5, 1)]


def test_fewer_rows_than_fails_on_greater_or_equal_counts(sides):
    larger_df, smaller_df = sides
    assert (
        score(
            comparisons.fewer_rows_than(larger_df, smaller_df, ["g"]),
            comparisons.FEWER_ROWS_SCORE,
        )
        == 3
    )
    assert (
        score(
            comparisons.fewer_rows_than(smaller_df, larger_df),
            comparisons.FEWER_ROWS_SCORE,
        )
        == 0
    )
    assert (
        score(
            comparisons.fewer_rows_than(larger_df, larger_df),
            comparisons.FEWER_ROWS_SCORE,
        )
        == 1
    )


def test_cardinality_equality(sides):
    differences = [(1, 3), (1, 1), (3, 1), (4, 2)]
    assert_same_rows(
        comparisons.cardinality_equality(sides[0], "g", sides[1], "g"), differences
    )
    assert_same_rows(
        comparisons.cardinality_equality(sides[1], "g", sides[0], "g"), differences
    )


def test_equality_compares_sets_after_rounding(frame):
    a = frame(
        "id int, v double",
        (1, 10.0000001),
        (2, None),
        (2, None),
        (3, math.nan),
        (4, 2.6749996),
        (5, 1),
    )
    b = frame("v double, id int", (10.0, 1), (None, 2), (math.nan, 3), (2.68, 4))
    rounded_diff_df = comparisons.equality(a, b, precision=2)
    assert collect_rows(rounded_diff_df) == [("a_minus_b", 5, 1.0)]
    assert score(rounded_diff_df, comparisons.EQUALITY_SCORE) == 2
    assert sorted(collect_column(comparisons.equality(a, b), "id")) == [1, 1, 4, 4, 5]
    assert collect_rows(comparisons.equality(b, a, exclude=["V"])) == [("b_minus_a", 5)]


def test_equality_rejects_ambiguous_column_selection(frame):
    a = frame("id int, v int")
    b = frame("id int, w int")
    assert collect_rows(comparisons.equality(a, b, compare=["id"])) == []
    with pytest.raises(ValueError, match="only one of the tables"):
        comparisons.equality(a, b)
    with pytest.raises(ValueError, match="not both"):
        comparisons.equality(a, a, compare=["id"], exclude=["v"])


def test_sequential_values_reports_gaps_and_duplicates(frame):
    df = frame(
        "g string, n bigint",
        ("a", 2),
        ("a", 4),
        ("a", 4),
        ("a", 8),
        ("a", None),
        (None, 1),
        (None, 3),
    )
    failures_df = sequences.sequential_values(df, "n", step=2, group_by=["g"])
    assert failures_df.columns == ["g", "n", "previous_n"]
    assert_same_rows(failures_df, [("a", 4, 4), ("a", 8, 4)])
    assert_same_rows(sequences.sequential_values(df, "n"), [(4, 4), (8, 4)])


def test_sequential_values_supports_time_units(frame):
    hours_df = frame(
        "at timestamp_ntz", *(datetime(2024, 3, 10, hour) for hour in (1, 2, 3, 5))
    )
    assert collect_column(
        sequences.sequential_values(hours_df, "at", unit="hour"), "at"
    ) == [datetime(2024, 3, 10, 5)]
    months_df = frame("day date", date(2024, 1, 1), date(2024, 2, 1), date(2024, 4, 1))
    assert collect_column(
        sequences.sequential_values(months_df, "day", unit="month"), "day"
    ) == [date(2024, 4, 1)]


def test_sequential_values_reports_gap_after_min_date_without_raising(frame):
    days_df = frame("micros bigint", -(2**63), 0).select(
        from_epoch_micros("micros").cast("date").alias("day")
    )
    assert collect_column(
        sequences.sequential_values(days_df, "day", unit="day"), "day"
    ) == [date(1970, 1, 1)]


@pytest.mark.parametrize(
    ("gaps", "zero_length_allowed", "failing"),
    [
        ("allowed", True, [5]),
        ("allowed", False, [5, 9]),
        ("not_allowed", True, [2, 5]),
        ("required", True, [0, 5, 7]),
    ],
)
def test_mutually_exclusive_ranges(frame, gaps, zero_length_allowed, failing):
    df = frame("low int, high int", (0, 2), (2, 3), (5, 8), (7, 9), (9, 9))
    failures_df = sequences.mutually_exclusive_ranges(
        df, "low", "high", (), gaps, zero_length_allowed
    )
    assert sorted(collect_column(failures_df, "lower_bound")) == failing


def test_ranges_with_null_bounds_fail_and_sort_last(frame):
    df = frame("cab int, low int, high int", (1, 0, 1), (1, None, 5), (2, 0, None))
    assert_same_rows(
        sequences.mutually_exclusive_ranges(df, "low", "high", "cab"),
        [
            (1, 0, 1, None, False, True, False),
            (1, None, 5, None, True, False, True),
            (2, 0, None, None, True, False, True),
        ],
    )
    with pytest.raises(ValueError, match="gaps"):
        sequences.mutually_exclusive_ranges(df, "low", "high", gaps="sometimes")


def test_sequential_values_accepts_sql_expression(frame):
    codes_df = frame("code string", "n1", "n2", "n4")
    assert collect_rows(
        sequences.sequential_values(codes_df, "int(substr(code, 2))")
    ) == [(4, 2)]


def test_equality_handles_column_name_collisions(frame):
    schema = "count_a int, _is_a int, _bucket int, which_diff string, column_0 double"
    df = frame(schema, (1, 2, 3, "same", 0.5), (0, 0, 0, "mine", 0.25))
    diff_df = comparisons.equality(
        df, frame(schema, (1, 2, 3, "same", 0.5001)), precision=2
    )
    assert diff_df.columns == [
        "which_diff",
        "count_a",
        "_is_a",
        "_bucket",
        "_which_diff",
        "column_0",
    ]
    assert collect_rows(diff_df) == [("a_minus_b", 0, 0, 0, "mine", 0.25)]
