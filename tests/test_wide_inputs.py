"""Wide pivots, unions of many shards and hash-based comparisons match their naive equivalents."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.records import write_records
from tests.support import assert_same_rows, physical_plan, collect_rows, collect_column
from tripmart.operators.reshaping import pivot, pivot_columns
from tripmart.operators.unions import union_by_pattern, union_relations
from tripmart.quality.comparisons import equality

VALUES = [*range(9), None, 99]


@pytest.fixture
def fares(frame):
    rng = random.Random(1)
    rows = [
        (
            rng.choice([1, 2, None]),
            rng.choice([*range(12), None]),
            rng.choice([None, -3, 0, 4, 4, 9]),
        )
        for _ in range(120)
    ]
    # Edge cases: zone 3 matches one pivot value but has a null fare; zone 4 matches no pivot value.
    return frame(
        "`zone.id` int, slot bigint, value int", *rows, (3, 5, None), (4, 50, 1)
    )


@pytest.mark.parametrize(
    ("aggregate", "then_value", "else_value", "distinct"),
    [
        ("sum", "1", 0, False),
        ("sum", "value", 0, False),
        ("SUM", "decimal(value)", Decimal("0.5"), False),
        ("count", "value", 0, False),
        ("count", "value", None, True),
        ("avg", "value", 2, False),
        ("avg", "value", None, True),
        ("min", "value", 0.5, False),
        ("max", "string(value)", "2", False),
        ("max", "100 / (slot - 50)", None, False),
    ],
)
def test_two_phase_pivot_matches_conditional_aggregation(
    fares, aggregate, then_value, else_value, distinct
):
    options = {
        "aggregate": aggregate,
        "then_value": F.expr(then_value),
        "else_value": else_value,
        "distinct": distinct,
    }
    actual = pivot(fares, ["zone.id"], "slot", VALUES, **options)
    expected = fares.groupBy("`zone.id`").agg(*pivot_columns("slot", VALUES, **options))
    assert "Join" in physical_plan(actual) and actual.dtypes == expected.dtypes
    assert_same_rows(actual, expected)


def test_two_phase_pivot_handles_no_group_keys_and_empty_input(fares):
    for df in (fares, fares.limit(0)):
        assert_same_rows(
            pivot(df, [], "slot", VALUES), df.agg(*pivot_columns("slot", VALUES))
        )


def test_pivot_per_row_cost_is_independent_of_value_count(spark):
    df = spark.range(3000).selectExpr("id % 2 AS side", "id % 300 AS code")

    def get_pre_shuffle_plan(num_values):
        plan = physical_plan(pivot(df, ["side"], "code", range(num_values)))
        return plan.rpartition("Exchange hashpartitioning")[2].partition(
            "BroadcastExchange"
        )[0]

    narrow_plan, wide_plan = map(get_pre_shuffle_plan, (10, 400))
    assert "partial_sum" in wide_plan and wide_plan.count("#") == narrow_plan.count("#")
    actual = collect_rows(pivot(df, ["side"], "code", range(400)).filter("side = 0"))
    assert actual == [(0, *[10, 0] * 150, *[0] * 100)]


@pytest.mark.parametrize(
    "cell", ["concat('text ', id)", "date_add(DATE '2024-01-01', int(id))"]
)
def test_pivot_aggregate_count_is_constant_for_strings_and_dates(spark, cell):
    df = spark.range(80).selectExpr(
        "id DIV 40 AS record", "id % 40 AS field", f"{cell} AS value"
    )
    options = {"aggregate": "max", "then_value": F.col("value"), "else_value": None}
    narrow_df, wide_df = (
        pivot(df, ["record"], "field", range(num_values), **options)
        for num_values in (10, 60)
    )
    assert physical_plan(wide_df).count("max(") == physical_plan(narrow_df).count(
        "max("
    )
    values = collect_column(df, "value")
    assert_same_rows(
        wide_df, [(0, *values[:40], *[None] * 20), (1, *values[40:], *[None] * 20)]
    )


def test_union_reads_same_schema_shards_in_single_scan(spark, tmp_path, warehouse):
    schema = warehouse.raw.name
    spark.sql(f"CREATE SCHEMA {schema}")
    for index in range(1000):
        write_records(tmp_path / str(index) / "part.parquet", [{"n": index}], "n int")
        spark.sql(
            f"CREATE TABLE {schema}.shard_{index} (n int) USING parquet LOCATION '{tmp_path}/{index}'"
        )
    shards = union_by_pattern(spark, schema, "shard%", where="n > 0")
    plan = physical_plan(shards)
    assert plan.count("FileScan") == 1 and "GreaterThan(n,0)" in plan
    assert_same_rows(shards, [(f"shard_{index}", index) for index in range(1, 1000)])


def test_union_of_mixed_shards_matches_per_table_reads(spark, tmp_path, warehouse):
    layer = warehouse.raw
    schema = "uri string, label int"
    for index, name in enumerate(
        ["a b%20+é/part", "plain/part", "file.parquet", "deeper/down/part"]
    ):
        write_records(tmp_path / name, [{"uri": name, "label": index}], schema)
    (tmp_path / "empty").mkdir()
    locations = [
        "a b%20+é",
        "plain",
        "plain",
        "file.parquet",
        "empty",
        "deeper/down",
        "plain/part",
    ]
    for index, location in enumerate(locations):
        layer.declare(f"s{index}", str(tmp_path / location), schema)
    for name, location in (("s_narrow", "plain"), ("s_missing", "missing")):
        layer.declare(name, str(tmp_path / location), "label int")
    for statement in (
        "VIEW {}.s_view AS SELECT 'v' AS uri, 7 AS label",
        "TABLE {}.s_parts USING parquet PARTITIONED BY (label) AS SELECT 'p' AS uri, 8 AS label",
        "TABLE {}.s_csv1 USING csv OPTIONS (sep ';') AS SELECT 'c,d' AS uri, 9 AS label",
        "TABLE {}.s_csv2 USING csv AS SELECT 'c;d' AS uri, 10 AS label",
    ):
        spark.sql(f"CREATE {statement.format(layer.name)}")

    names = sorted(
        row.tableName
        for row in spark.sql(f"SHOW TABLES IN {layer.name} LIKE 's*'").collect()
    )
    expected = union_relations(
        {name: spark.table(layer.qualified(name)) for name in names}
    )
    actual = union_by_pattern(spark, layer.name, "s%")
    assert actual.dtypes == expected.dtypes and actual.count() == 11
    assert physical_plan(actual).count("FileScan") == 7
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    ("one", "other", "differences"),
    [
        ("(1, int(NULL))", "(int(NULL), 1)", 2),
        ("(array(array(1), array(2)), 0)", "(array(array(1, 2)), 0)", 2),
        ("(array('null', NULL), 0)", "(array(NULL, 'null'), 0)", 2),
        ("(1, 1), (1, 1)", "(2, 2), (2, 2)", 2),
        ("(1, 1), (1, 1), (2, 2)", "(2, 2), (1, 1)", 0),
        ("(0D, double('NaN')), (-0D, double('NaN'))", "(0D, double('NaN'))", 0),
        (
            "(map(1, 1, 2, 2), 0), (map(2, 2, 1, 1), 0)",
            "(map(1, 1, 2, 2), 0), (map(1, 3), 0)",
            1,
        ),
        (
            "('a' COLLATE UTF8_LCASE, 0), ('A' COLLATE UTF8_LCASE, 0)",
            "('a' COLLATE UTF8_LCASE, 0)",
            0,
        ),
    ],
)
def test_hash_comparison_has_no_false_negatives_or_positives(
    spark, one, other, differences
):
    dfs = (
        spark.sql(f"SELECT * FROM VALUES {rows} AS side(hash, sign)")
        for rows in (one, other)
    )
    assert equality(*dfs).count() == differences
