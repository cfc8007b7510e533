import random
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, connect_duckdb, collect_rows, collect_column
from tripmart.functions.times import from_epoch_micros, to_epoch_micros
from tripmart.operators import queries, temporal, values
from tripmart.operators.columns import nullify_empty_strings, select_star
from tripmart.operators.deduplication import deduplicate, mark_first
from tripmart.operators.neighbours import with_next_row
from tripmart.operators.repetition import repeat_rows
from tripmart.operators.reshaping import pivot, unpivot
from tripmart.operators.series import date_spine, generate_series
from tripmart.operators.temporal import (
    as_of_join,
    interval_join,
    aggregate_covering_intervals,
)
from tripmart.operators.unions import find_tables, union_by_pattern, union_relations
from tripmart.operators.values import (
    column_values,
    list_column_values,
    filter_by_matching_spans,
    filter_by_matching_values,
)


def test_generate_series_starts_at_one_and_requires_positive_bound(spark):
    assert collect_column(generate_series(spark, 50), "generated_number") == list(
        range(1, 51)
    )
    with pytest.raises(ValueError, match="positive"):
        generate_series(spark, 0)


@pytest.mark.parametrize(
    ("unit", "start", "end", "steps"),
    [
        (
            "day",
            date(2024, 2, 28),
            date(2024, 3, 1),
            [date(2024, 2, 28), date(2024, 2, 29)],
        ),
        (
            "week",
            date(2024, 1, 7),
            date(2024, 1, 15),
            [date(2024, 1, 7), date(2024, 1, 14)],
        ),
        (
            "MONTH",
            date(2024, 1, 31),
            date(2024, 4, 1),
            [date(2024, 1, 31), date(2024, 2, 29), date(2024, 3, 31)],
        ),
        ("year", date(2023, 12, 31), date(2024, 1, 1), [date(2023, 12, 31)]),
        (
            "hour",
            datetime(2024, 3, 10, 1, 50),
            datetime(2024, 3, 10, 3, 10),
            [datetime(2024, 3, 10, 1, 50), datetime(2024, 3, 10, 2, 50)],
        ),
    ],
)
def test_date_spine_has_one_row_per_boundary_crossed(spark, unit, start, end, steps):
    assert (
        collect_column(date_spine(spark, unit, start, end), f"date_{unit.lower()}")
        == steps
    )


@pytest.mark.parametrize(
    ("unit", "end"),
    [("month", date(2024, 1, 31)), ("day", None), ("age", date(2025, 1, 1))],
)
def test_date_spine_rejects_empty_range_and_unknown_unit(spark, unit, end):
    with pytest.raises(ValueError):
        date_spine(spark, unit, date(2024, 1, 1), end)


def test_select_star_ignores_case_and_unknown_columns(frame):
    df = frame("`a.b` int, Plate string, c int", (1, "x", 2))
    assert select_star(df, ["PLATE", "absent"], "p_", "_s").first().asDict() == {
        "p_a.b_s": 1,
        "p_c_s": 2,
    }
    assert select_star(df, df.columns).columns == []


def test_only_empty_strings_become_null(frame):
    df = frame("a string, b string, c int", ("", "", 0), (" ", None, 1))
    assert collect_rows(nullify_empty_strings(df)) == [(None, None, 0), (" ", None, 1)]
    assert collect_rows(nullify_empty_strings(df, ["B", "c"])) == [
        ("", None, 0),
        (" ", None, 1),
    ]


def test_deduplicate_keeps_whole_rows_and_groups_null_keys(frame):
    df = frame(
        "k int, version int, note string",
        (1, 1, "old"),
        (1, 2, None),
        (None, 1, "a"),
        (None, 3, "b"),
    )
    latest_df = deduplicate(df, ["k"], [F.desc("version")])
    assert_same_rows(latest_df, [(1, 2, None), (None, 3, "b")])
    assert_same_rows(deduplicate(latest_df, ["k"], ["version"]), latest_df)
    with pytest.raises(ValueError, match="order"):
        deduplicate(df, ["k"], [])


def test_mark_first_flags_one_row_per_key_across_partitions(frame):
    rng = random.Random(1)
    pairs = [
        (rng.choice([None, 0, 0, 0, *range(20)]), rng.randrange(9)) for _ in range(400)
    ]
    marked_df = mark_first(
        frame("k int, v int", *pairs).repartition(7), ["k"], ["v"], "first"
    )
    min_by_key = {key: min(v for k, v in pairs if k == key) for key, _ in pairs}
    assert_same_rows(marked_df.drop("first"), pairs)
    assert_same_rows(marked_df.filter("first").drop("first"), min_by_key.items())


@pytest.mark.parametrize("slices", [1, 3, 64])
@pytest.mark.parametrize("size", [0, 1, 300])
def test_with_next_row_matches_sorted_order_for_any_slice_count(frame, slices, size):
    rng = random.Random(size)
    pairs = [
        (rng.choice([None, 1, 1, 1, *range(2, 12)]), rng.choice([5, 5, 5, *range(30)]))
        for _ in range(size)
    ]
    all_rows = []
    for group in {group for group, _ in pairs}:
        ordered = sorted(value for key, value in pairs if key == group)
        all_rows += [
            (group, value, next_value)
            for value, next_value in zip(ordered, [*ordered[1:], None])
        ]

    differs = ~F.col("v").eqNullSafe(F.col("next_row.v"))
    df = frame("g int, v int", *pairs).repartition(5)
    for predicate, expected in (
        (F.lit(True), all_rows),
        (differs, [row for row in all_rows if row[1] != row[2]]),
    ):
        result_df = with_next_row(df, ["g"], [F.col("v")], predicate, slices)
        assert_same_rows(result_df.select("g", "v", "next_row.v"), expected)


def test_repeat_rows_is_exact_across_chunks(frame):
    counts_df = frame("k string, n bigint", ("a", 1), ("b", 10), (None, 11))
    assert Counter(collect_column(repeat_rows(counts_df, "n", chunk_size=5), "k")) == {
        "a": 1,
        "b": 10,
        None: 11,
    }


def test_column_values_breaks_ties_by_value_with_nulls_last(frame):
    df = frame("v string, w int", ("b", 1), ("a", 1), (None, 1), ("c", 9), ("c", 0))
    assert collect_rows(column_values(df, "v", limit=3)) == [
        (1, "c", 2),
        (2, "a", 1),
        (3, "b", 1),
    ]
    by_weight_df = column_values(
        df, "v", where="w > 0", order_by="max(w)", descending=False
    )
    assert collect_column(by_weight_df, "value") == ["a", "b", None, "c"]


def test_list_column_values_falls_back_to_default(spark, frame):
    df = frame("v int", 1, 2, 2)
    assert list_column_values(spark, df, "v") == [2, 1]
    assert list_column_values(spark, df, "v", default=[7], where="v > 5") == [7]
    assert list_column_values(spark, "no_such_table", "v", default=[]) == []
    with pytest.raises(LookupError):
        list_column_values(spark, "no_such_table", "v")
    with pytest.raises(ValueError, match="more than 1"):
        list_column_values(spark, df, "v", max_values=1)


@pytest.mark.parametrize("most_listed", [1, 100])
def test_filter_by_matching_values_returns_same_rows_via_filter_or_join(
    frame, monkeypatch, most_listed
):
    monkeypatch.setattr(values, "MAX_LISTED_VALUES", most_listed)
    filtered_df = filter_by_matching_values(
        frame("m string", "a", "a", "b", "c", None),
        "m",
        frame("m string", "a", "c", "c", None),
    )
    assert sorted(collect_column(filtered_df, "m")) == ["a", "a", "c"]


def test_pivot_fills_empty_cells_with_zero_and_keeps_unmatched_groups(frame):
    df = frame(
        "zone int, kind string, fare int",
        (1, "card", 5),
        (1, "card", 7),
        (1, "cash", 2),
        (None, "gift", 9),
    )
    counts_df = pivot(
        df, ["zone"], "kind", ["card", "Rider's pass"], prefix="by ", clean_names=True
    )
    assert counts_df.columns == ["zone", "by_card", "by_riders_pass"]
    assert_same_rows(counts_df, [(1, 2, 0), (None, 0, 0)])
    max_fare_df = pivot(
        df,
        [],
        "kind",
        ["CA%"],
        comparison="ilike",
        aggregate="max",
        then_value=F.col("fare"),
    )
    assert collect_rows(max_fare_df) == [(7,)]
    assert collect_rows(pivot(df, [], "fare", [2, 7], comparison=">")) == [(3, 1)]


@pytest.mark.parametrize(
    "choices",
    [
        {"comparison": "~"},
        {"clean_names": True},
        {"distinct": True, "aggregate": "mode"},
    ],
)
def test_pivot_rejects_invalid_options(frame, choices):
    with pytest.raises(ValueError):
        pivot(frame("kind string"), [], "kind", ["a b", "a-b"], **choices)


def test_dynamic_pivot_has_one_column_per_value_ordered_by_frequency(spark, data_dir):
    with connect_duckdb(data_dir) as conn:
        records = conn.sql(
            "SELECT pulocationid, payment_type FROM raw_trips"
        ).fetchall()
    cell_counts = Counter(records)
    totals = Counter(payment for _, payment in records)
    payments = sorted(
        totals, key=lambda payment: (-totals[payment], payment is None, payment)
    )

    result_df = queries.discovered_payment_counts(spark, data_dir)
    assert result_df.columns[1:] == [
        f"payment_{'null' if payment is None else payment}" for payment in payments
    ]
    zones = {zone for zone, _ in records}
    assert_same_rows(
        result_df,
        [
            (zone, *(cell_counts[zone, payment] for payment in payments))
            for zone in zones
        ],
    )


def test_unpivot_keeps_nulls_and_casts_values_to_string(frame):
    df = frame(
        "id int, Open boolean, since date, note string, skip int",
        (1, True, date(2024, 1, 2), None, 0),
    )
    long_df = unpivot(df, keep=["ID"], remove=["SKIP"], field_name="field")
    assert long_df.columns == ["id", "field", "value"]
    assert_same_rows(
        long_df, [(1, "open", "true"), (1, "since", "2024-01-02"), (1, "note", None)]
    )
    for id_columns in (["absent"], df.columns):
        with pytest.raises(ValueError):
            unpivot(df, id_columns)


@pytest.fixture
def two_layouts(frame):
    return {
        "old": frame("id int, code string", (1, "x"), (1, "x")),
        "new": frame("colour string, CODE int, ID double", ("red", 7, 2.5)),
    }


def test_union_takes_column_order_and_type_from_first_occurrence(two_layouts):
    df = union_relations(two_layouts)
    assert df.dtypes == [
        ("source_relation", "string"),
        ("id", "int"),
        ("code", "string"),
        ("colour", "string"),
    ]
    assert_same_rows(
        df, [("old", 1, "x", None), ("old", 1, "x", None), ("new", 3, "7", "red")]
    )


def test_union_applies_filter_type_overrides_and_exclusions(two_layouts):
    options = {
        "exclude": ["Colour"],
        "column_types": {"Id": "double"},
        "source_column": None,
        "where": "id > 1",
    }
    assert collect_rows(union_relations(two_layouts, **options)) == [(2.5, "7")]


@pytest.mark.parametrize(
    "choices",
    [
        {"include": ["id"], "exclude": ["code"]},
        {"include": ["absent"]},
        {"source_column": "Colour"},
    ],
)
def test_union_rejects_invalid_column_options(two_layouts, choices):
    with pytest.raises(ValueError):
        union_relations(two_layouts, **choices)


def test_shards_are_found_by_pattern_across_schemas(spark, frame, warehouse):
    raw, final = warehouse.raw, warehouse.final
    raw.publish("day_1", frame("a int", 1))
    raw.publish("day_2", frame("a int, b int", (2, 2)))
    raw.publish("day_2_tmp", frame("a int", 9))
    final.publish("day_3", frame("b int", 3))

    shards_df = union_by_pattern(spark, raw.name.upper(), "DAY%", exclude_tables="%TMP")
    assert_same_rows(shards_df, [("day_1", 1, None), ("day_2", 2, 2)])
    schema_pattern = raw.name.removesuffix("raw") + "%"
    assert find_tables(spark, schema_pattern, "day__") == [
        (final.name, "day_3"),
        (raw.name, "day_1"),
        (raw.name, "day_2"),
    ]
    assert f"{final.name}.day_3" in collect_column(
        union_by_pattern(spark, schema_pattern, "day__"), "source_relation"
    )
    with pytest.raises(LookupError):
        union_by_pattern(spark, raw.name, "night%")


@pytest.mark.parametrize(
    ("order", "kept"),
    [
        ("version desc", "b"),
        (["version DESC NULLS FIRST"], "none"),
        ("version", "none"),
        ("version asc nulls last", "a"),
        ("coalesce(version, 2) desc, concat(`desc`, ', desc') desc", "none"),
    ],
)
def test_deduplicate_accepts_sql_order_by_strings(frame, order, kept):
    df = frame(
        "k int, version int, desc string", (1, 1, "a"), (1, 2, "b"), (1, None, "none")
    )
    assert collect_column(deduplicate(df, ["k"], order), "desc") == [kept]


def test_sort_direction_is_never_silently_ignored(frame):
    df = frame("v string", "b", "b", "b", "a", "a", "c")
    expected = {
        "count(*) asc": "cab",
        "count(*) desc": "bac",
        "v": "abc",
        "v desc": "cba",
        "count(*) > 1 desc, v": "abc",
    }
    assert {
        order: "".join(collect_column(column_values(df, "v", order_by=order), "value"))
        for order in expected
    } == expected
    with pytest.raises(ValueError, match="alias"):
        deduplicate(df, ["v"], F.expr("v desc"))


def test_date_spine_accepts_string_bounds(spark):
    assert collect_rows(date_spine(spark, "day", "2018-01-01", "2018-01-03")) == [
        (date(2018, 1, 1),),
        (date(2018, 1, 2),),
    ]
    hours_df = date_spine(spark, "hour", "2018-01-01 10:30", "2018-01-01 11:00")
    assert collect_rows(hours_df) == [(datetime(2018, 1, 1, 10, 30),)]


def test_shards_are_found_in_named_catalog(spark, frame, warehouse):
    warehouse.raw.publish("shard_1", frame("n int", 1))
    assert collect_rows(
        union_by_pattern(spark, warehouse.raw.name, "shard%", catalog="spark_catalog")
    ) == [("shard_1", 1)]
    with pytest.raises(Exception, match="no_such_catalog"):
        find_tables(spark, "%", "%", catalog="no_such_catalog")


@pytest.mark.parametrize("most_listed", [1, 100])
def test_filter_by_matching_spans_is_exact_via_limited_ranges_or_join(
    frame, monkeypatch, most_listed
):
    monkeypatch.setattr(values, "MAX_LISTED_VALUES", most_listed)
    df = frame("t bigint", -(2**63), *range(-30, 90), None)
    other_df = frame("t bigint", -(2**63), -1, 20, 29, 70, None)
    matched = collect_column(
        filter_by_matching_spans(df, "t", other_df, width=10, ranges=2), "t"
    )
    assert sorted(matched) == [-(2**63), *range(-10, 0), *range(20, 30), *range(70, 80)]


def test_temporal_joins_match_brute_force(frame):
    rng = random.Random(1)

    def random_ts():
        ts = datetime(
            rng.choice([1960, 2024, 2024]), rng.randint(1, 4), rng.randint(1, 3)
        )
        return ts if rng.random() < 0.9 else None

    events, intervals = (
        [(rng.choice([None, 1, 1, 2]), i, random_ts(), random_ts()) for i in range(60)]
        for _ in "ab"
    )
    events_df = frame(
        "k int, event int, at timestamp_ntz", *(row[:3] for row in events)
    )
    intervals_df = frame(
        "k int, n int, since timestamp_ntz, until timestamp_ntz", *intervals
    )
    joinable = [iv for iv in intervals if iv[0] and iv[2]]
    candidates = [
        (row, [iv for iv in joinable if row[2] and iv[0] == row[0] and iv[2] <= row[2]])
        for row in events
    ]
    latest = [
        (row[1], max(matches, key=lambda iv: (iv[2], iv[1]))[1] if matches else None)
        for row, matches in candidates
    ]
    assert_same_rows(
        as_of_join(events_df, intervals_df, "k", "at", "since", ["n"]).select(
            "event", "n"
        ),
        latest,
    )
    covering = [
        (row[1], iv[1])
        for row, matches in candidates
        for iv in matches
        if iv[3] and row[2] < iv[3]
    ]
    assert_same_rows(
        interval_join(events_df, intervals_df, "k", "at", "since", "until").select(
            "event", "n"
        ),
        covering,
    )


def test_aggregate_covering_intervals_matches_brute_force(frame, monkeypatch):
    """Timestamps cluster around the Unix epoch and a DST gap, microseconds to years apart. Only key 1 is skewed."""
    monkeypatch.setattr(temporal, "MOST_PAIRED", 20)
    rng = random.Random(2)

    def random_ts():
        offset = timedelta(
            microseconds=rng.randint(-3, 3) * rng.choice([1, 1, 10**5, 10**9, 10**14])
        )
        return (
            rng.choice([datetime(1970, 1, 1), datetime(2024, 3, 10, 2)]) + offset
            if rng.random() < 0.95
            else None
        )

    events = [(rng.choice([None, 1, 1, 2, 3]), random_ts()) for _ in range(400)]
    intervals = [
        (key, i, random_ts(), random_ts())
        for i, key in enumerate([None, 2] * 20 + [1] * 600)
    ]
    matches = {(key, ts): [] for key, ts in events if key and ts}
    for (key, ts), ids in matches.items():
        ids += [
            i
            for k, i, start, end in intervals
            if k == key and start and end and start <= ts < end
        ]
    events_df = frame("k int, at timestamp_ntz", *events)
    intervals_df = frame(
        "k int, n int, since timestamp_ntz, until timestamp_ntz", *intervals
    )
    totals_df = aggregate_covering_intervals(
        events_df, intervals_df, "k", "at", "since", "until", F.col("n")
    )
    assert_same_rows(
        totals_df,
        [(*event, len(ids), max(ids)) for event, ids in matches.items() if ids],
    )


def test_aggregate_covering_intervals_avoids_materializing_ten_billion_pairs(spark):
    size, row_id = 100_000, F.col("id")
    bounds = {
        "since": from_epoch_micros(row_id * 1000),
        "until": from_epoch_micros((row_id + size) * 1000),
    }
    intervals_df = spark.range(size).withColumns({"k": F.lit(1), **bounds})
    events_df = spark.range(2 * size).select(
        F.lit(1).alias("k"), bounds["since"].alias("at")
    )
    totals_df = aggregate_covering_intervals(
        events_df, intervals_df, "k", "at", "since", "until", row_id
    )
    step = to_epoch_micros("at") / 1000
    expected = {
        "n_covering": F.least(step + 1, 2 * size - 1 - step),
        "greatest": F.least(step, F.lit(size - 1)),
    }
    match_counts_df = totals_df.agg(
        *(F.count_if(F.col(name) == value) for name, value in expected.items()),
        F.count("*"),
    )
    assert_same_rows(match_counts_df, [(2 * size - 1,) * 3])
