import os
from datetime import UTC, date, datetime, timedelta
from unittest.mock import patch
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from tests.records import micros, record, write_records
from tests.support import (
    assert_same_rows,
    collect_rows,
    stopping_at_commit,
    collect_column,
)
from tripmart.reports.loads import compute_control_totals, summarize_file_versions
from tripmart.sources.conforming import (
    conform,
    count_rejected_values,
    get_rejected_rows,
)
from tripmart.sources.landing import build_landing_manifest, list_months
from tripmart.sources.loading import (
    RAW_TRIPS,
    load_files,
    read_load_history,
    load_months,
    find_pending_files,
    raw_table,
    read_rows_with_lineage,
)
from tripmart.sources.quarantine import quarantine_month
from tripmart.sources.seeds import load_seed, read_seed, read_rejected_records
from tripmart.sources.warehouse import Warehouse


@pytest.fixture
def land(tmp_path):
    """Return a helper that writes a monthly landing file with one record per total amount."""

    def write(month, *totals):
        path = tmp_path / f"trips_{month}.parquet"
        write_records(path, [record(total_amount=total) for total in totals])
        return path

    return write


@pytest.fixture
def load(tmp_path, warehouse):
    """Return a helper that loads January to April 2024, simulating a new process on each call."""
    return lambda run=None: load_months(
        str(tmp_path), raw_table(warehouse), "2024-01", "2024-04", run
    )


def loaded_totals(warehouse):
    return sorted(collect_column(raw_table(warehouse).read(), "total_amount"))


def test_list_months_crosses_year_boundary_and_defaults_to_current_month():
    assert list_months("2024-11", "2025-02") == [
        "2024-11",
        "2024-12",
        "2025-01",
        "2025-02",
    ]
    assert list_months("2024-01")[-1] == f"{date.today():%Y-%m}"
    with pytest.raises(ValueError, match="YYYY-MM"):
        list_months("2024-13")


def test_columns_are_matched_by_name_across_schemas(spark, tmp_path, warehouse, load):
    pickup = datetime(2024, 3, 10, 2, 30)
    inputs_by_month = {
        "2024-01": (
            "VendorID int, cordon_fee double, TPEP_Pickup_Datetime timestamp_ntz",
            (1, 0.75, pickup),
        ),
        "2024-02": (
            "tpep_pickup_datetime string, vendorid string",
            (f" {pickup} ", "1.5"),
        ),
        "2024-03": (
            "vendorid double, tpep_pickup_datetime timestamp",
            (2.5, pickup.replace(tzinfo=UTC)),
        ),
    }
    for month, (schema, values) in inputs_by_month.items():
        column_names = [column.split()[0] for column in schema.split(", ")]
        write_records(
            tmp_path / f"trips_{month}.parquet",
            [dict(zip(column_names, values))],
            schema,
        )
    load()

    expected = [
        (vendor, micros(pickup), *[None] * 9, f"2024-0{vendor}") for vendor in (1, 2, 3)
    ]
    assert_same_rows(raw_table(warehouse).read(), expected)
    catalog_df = spark.table(warehouse.raw.register(RAW_TRIPS))
    assert_same_rows(catalog_df.drop("write_id"), expected)


def test_load_stops_at_first_missing_month(spark, warehouse, land, load):
    for month, total in (("2023-12", 9.0), ("2024-01", 1.0), ("2024-03", 3.0)):
        land(month, total, total)
    assert collect_rows(load().by_month(spark)) == [
        ("2024-01", "loaded", 2, 0),
        ("2024-02", "missing", 0, 0),
        ("2024-03", "not_reached", 0, 0),
        ("2024-04", "not_reached", 0, 0),
    ]
    assert loaded_totals(warehouse) == [1, 1]


def test_zero_row_file_loads_without_blocking_later_months(spark, land, load):
    land("2024-01")
    land("2024-02", 2.0)
    assert collect_rows(load().by_month(spark))[:2] == [
        ("2024-01", "loaded", 0, 0),
        ("2024-02", "loaded", 1, 0),
    ]


def test_cast_failure_rejects_only_affected_row(spark, tmp_path, warehouse, load):
    records = [{"total_amount": text} for text in ("1.5", "n/a", "", None)]
    write_records(tmp_path / "trips_2024-01.parquet", records, "total_amount string")
    report = load()
    assert collect_rows(report.by_month(spark))[0] == ("2024-01", "partial", 2, 2)
    assert collect_rows(report.by_file(spark).select("file_name", "rows_rejected")) == [
        ("trips_2024-01.parquet", 2)
    ]
    assert_same_rows(
        raw_table(warehouse).read().select("total_amount"), [(1.5,), (None,)]
    )
    assert not report.has_errors


def test_every_row_is_either_conformed_or_rejected(frame):
    df = frame(
        "source_month string, vendorid string, tip_amount string",
        ("m", "1", "2"),
        ("m", "x", " "),
    )
    assert collect_rows(conform(df).select("vendorid", "tip_amount")) == [(1, 2.0)]
    assert collect_rows(get_rejected_rows(df)) == [("m", "x", " ")]
    assert_same_rows(
        count_rejected_values(df),
        [("m", "vendorid", "x", 1), ("m", "tip_amount", " ", 1)],
    )


@pytest.mark.parametrize("damage", ["cut short", "empty", "one bad part", "bad pages"])
def test_corrupt_file_is_skipped_and_retried_on_next_run(
    spark, tmp_path, warehouse, land, load, damage
):
    land("2024-01", 1.0)
    land("2024-03", 3.0)
    path = tmp_path / "trips_2024-02.parquet"
    if damage == "one bad part":
        write_records(path / "a.parquet", [record(total_amount=2.0)])
        path /= "b.parquet"
    write_records(path, [record(total_amount=2.0)])
    original = path.read_bytes()
    # Simulate file corruption.
    corrupted = {
        "empty": b"",
        "bad pages": original[:4] + bytes(200) + original[204:],
    }.get(damage, original[: len(original) // 2])
    path.write_bytes(corrupted)

    report = load()
    assert collect_column(report.by_month(spark), "status") == [
        "loaded",
        "failed",
        "loaded",
        "missing",
    ]
    assert report.has_errors and loaded_totals(warehouse) == [1, 3]

    path.write_bytes(original)
    assert not load().has_errors
    assert sorted(set(loaded_totals(warehouse))) == [1, 2, 3]


@pytest.mark.parametrize("commit", [1, 2, 3])
def test_crash_at_any_commit_does_not_lose_or_duplicate_rows(
    warehouse, land, load, commit
):
    land("2024-01", 1.0, 1.0)
    land("2024-02", 2.0)
    with stopping_at_commit(commit):
        load()
    load()
    assert loaded_totals(warehouse) == [1, 1, 2]


def test_incremental_load_reads_only_new_and_replaced_files(warehouse, land, load):
    january_path = land("2024-01", 1.0)
    land("2024-02", 2.0)
    load("first")

    # Corrupt the file while preserving its size and mtime to verify that it is not read again.
    original_stat = january_path.stat()
    january_path.write_bytes(bytes(original_stat.st_size))
    os.utime(january_path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    land("2024-02", 2.0, 2.5)
    land("2024-03", 3.0)
    for run in ("second", "third"):
        assert not load(run).has_errors

    table = raw_table(warehouse)
    assert_same_rows(
        compute_control_totals(table).select(
            "source_month", "loaded_in_run", "amount_sum"
        ),
        [
            ("2024-01", "first", 1.0),
            ("2024-02", "first", 2.0),
            ("2024-02", "second", 4.5),
            ("2024-03", "second", 3.0),
        ],
    )
    assert collect_rows(
        summarize_file_versions(table).filter(F.col("editions") > 1)
    ) == [("2024-02", 2, 3, 1)]


def test_spark_job_count_scales_with_schemas_not_files(spark, tmp_path):
    def count_jobs(files_per_month):
        landing_dir = tmp_path / str(files_per_month)
        job_group = uuid4().hex
        for month in list_months("2024-01", "2024-03"):
            for index in range(files_per_month):
                write_records(
                    landing_dir / f"typed{index}_{month}.parquet",
                    [record()] * (index + 1),
                )
                string_records = [{"vendorid": "1"}] + [{"vendorid": "n/a"}] * index
                write_records(
                    landing_dir / f"text{index}_{month}.parquet" / "part.parquet",
                    string_records,
                    "vendorid string",
                )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
        report = load_months(str(landing_dir), raw_table(Warehouse.scratch(spark)))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        expected_counts = [(1, i) for i in range(files_per_month)] + [
            (i + 1, 0) for i in range(files_per_month)
        ]
        assert [
            (file.rows_loaded, file.rows_rejected) for file in report.files
        ] == expected_counts * 3
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    assert count_jobs(10) == count_jobs(1)


def test_manifest_py4j_calls_do_not_scale_with_part_files(spark, tmp_path):
    def count_py4j_calls(num_parts):
        dataset_dir = tmp_path / str(num_parts) / "trips_2024-01.parquet"
        dataset_dir.mkdir(parents=True)
        for index in range(num_parts):
            (dataset_dir / f"part-{index}").write_bytes(bytes(index))
        gateway = spark.sparkContext._gateway._gateway_client
        with patch.object(
            gateway, "send_command", wraps=gateway.send_command
        ) as send_command_spy:
            manifest_df = build_landing_manifest(spark, str(dataset_dir.parent))
        assert collect_rows(
            manifest_df.select("source_month", "parts", "empty_parts")
        ) == [("2024-01", num_parts, 1)]
        # Ignore Py4J memory commands (prefix 'm'): they only release objects and depend on Python GC timing.
        return sum(
            not call.args[0].startswith("m") for call in send_command_spy.call_args_list
        )

    assert count_py4j_calls(2) >= count_py4j_calls(500)


def test_corrupt_parts_do_not_fail_other_files_with_same_schema(
    tmp_path, warehouse, load
):
    for index in range(5):
        for part in "ab":
            write_records(
                tmp_path / f"t{index}_2024-01.parquet" / part,
                [record(total_amount=float(index))],
            )
    # Simulate file corruption.
    for index, content in (
        (1, b"not Parquet at all"),
        (2, b""),
        (4, b"nor is this Parquet"),
    ):
        (tmp_path / f"t{index}_2024-01.parquet" / "b").write_bytes(content)
    assert [bool(file.error) for file in load().files] == [
        False,
        True,
        True,
        False,
        True,
    ]
    assert loaded_totals(warehouse) == [0, 0, 3, 3]
    pending_df = find_pending_files(
        build_landing_manifest(warehouse.raw.spark, str(tmp_path)), raw_table(warehouse)
    )
    assert sorted(name[:2] for name in collect_column(pending_df, "file_name")) == [
        "t1",
        "t2",
        "t4",
    ]


def test_special_character_paths_and_subdirectories_load_with_lineage(
    tmp_path, warehouse
):
    landing_dir = tmp_path / "a b%20+é"
    file_names = ["x[1]*_2024-01.parquet", "y %41+{z}_2024-01.parquet"]
    for vendor, name in enumerate(file_names):
        write_records(
            landing_dir / name,
            [{"vendorid": vendor}],
            "vendorid int, uri string, file_name string",
        )
    write_records(
        landing_dir / "z_2024-01.parquet" / "vendorid=2" / "part",
        [{"tip_amount": 1.0}],
        "tip_amount double",
    )
    (landing_dir / "notes.txt").write_text("not a monthly file")
    with stopping_at_commit(2):
        load_months(str(landing_dir), raw_table(warehouse), run="stopped")
    assert not load_months(
        str(landing_dir), raw_table(warehouse), run="again"
    ).has_errors

    table = raw_table(warehouse)
    lineage_df = read_rows_with_lineage(table).join(
        read_load_history(table), ["write_id", "file_name"], "full"
    )
    expected = [
        (vendor, name, "again")
        for vendor, name in enumerate([*file_names, "z_2024-01.parquet"])
    ]
    assert_same_rows(lineage_df.select("vendorid", "file_name", "run"), expected)


def test_loads_column_present_only_in_later_parts(tmp_path, warehouse, load):
    dataset_dir = tmp_path / "trips_2024-01.parquet"
    write_records(dataset_dir / "a", [{"vendorid": 1}], "vendorid int")
    write_records(
        dataset_dir / "b",
        [{"VendorID": 2, "tip_amount": 1.5}],
        "VendorID int, tip_amount double",
    )
    assert not load().has_errors
    assert_same_rows(
        raw_table(warehouse).read().select("vendorid", "tip_amount"),
        [(1, None), (2, 1.5)],
    )


def test_parts_with_conflicting_types_load_as_one_file_unless_one_is_corrupt(
    tmp_path, warehouse, load
):
    for name in ("drift [é]", "plain", "torn"):
        write_records(
            tmp_path / f"{name}_2024-01.parquet" / "a",
            [{"vendorid": 1}],
            "vendorid int",
        )
    for name in ("drift [é]", "torn"):
        string_records = [{"vendorid": "2"}, {"vendorid": "n/a"}]
        write_records(
            tmp_path / f"{name}_2024-01.parquet" / "b",
            string_records,
            "vendorid string",
        )
    # Simulate file corruption.
    (tmp_path / "torn_2024-01.parquet" / "c").write_bytes(b"not Parquet at all")
    results = [
        (file.rows_loaded, file.rows_rejected, bool(file.error))
        for file in load().files
    ]
    assert results == [(2, 1, False), (1, 0, False), (0, 0, True)]
    assert sorted(collect_column(raw_table(warehouse).read(), "vendorid")) == [1, 1, 2]


def test_quarantines_rejected_rows_across_part_schemas(tmp_path, warehouse):
    write_records(
        tmp_path / "trips_2024-01.parquet" / "a", [{"vendorid": 1}], "vendorid int"
    )
    write_records(
        tmp_path / "trips_2024-01.parquet" / "b",
        [{"vendorid": "n/a"}],
        "vendorid string",
    )
    assert collect_column(
        quarantine_month(str(tmp_path), "2024-01", warehouse.raw), "raw_value"
    ) == ["n/a"]


def test_file_replaced_after_listing_is_loaded_once(
    spark, tmp_path, warehouse, land, load
):
    land("2024-01", 1.0)
    os.utime(land("2024-02", 2.0), (1e9, 1e9))
    manifest_df = build_landing_manifest(spark, str(tmp_path))
    land("2024-02", 2.5)
    assert [
        file.source_month
        for file in load_files(manifest_df, raw_table(warehouse)).failed
    ] == ["2024-02"]
    assert loaded_totals(warehouse) == [1]
    assert not load().has_errors and loaded_totals(warehouse) == [1, 2.5]


def test_file_modified_within_quiet_period_is_deferred(
    spark, tmp_path, warehouse, land
):
    for part in "ab":
        write_records(
            tmp_path / "trips_2024-02.parquet" / part, [record(total_amount=2.0)]
        )
    for path in (land("2024-01", 1.0), tmp_path / "trips_2024-02.parquet" / "a"):
        os.utime(path, (1e9, 1e9))
    report = load_months(
        str(tmp_path),
        raw_table(warehouse),
        "2024-01",
        "2024-02",
        quiet=timedelta(hours=1),
    )
    assert collect_rows(report.by_month(spark)) == [
        ("2024-01", "loaded", 1, 0),
        ("2024-02", "missing", 0, 0),
    ]


def test_missing_landing_directory_raises(tmp_path, warehouse):
    with pytest.raises(FileNotFoundError):
        load_months(str(tmp_path / "absent"), raw_table(warehouse))


@pytest.fixture
def csv_file(tmp_path):
    def write(*lines):
        path = tmp_path / "seed.csv"
        path.write_text("\n".join(lines), encoding="utf-8-sig")
        return str(path)

    return write


def test_seed_types_are_inferred_unless_overridden(spark, csv_file):
    path = csv_file(
        "code,n,fee,day,open,name,blank",
        '007,1,2,2024-02-29,TRUE,"Quay, ""N""",',
        '010,,3,,false, é ,""',
    )
    seed_df = read_seed(spark, path, {"CODE": "string", "fee": "double"})
    assert [dtype for _, dtype in seed_df.dtypes] == [
        "string",
        "bigint",
        "double",
        "date",
        "boolean",
        "string",
        "string",
    ]
    assert collect_rows(seed_df) == [
        ("007", 1, 2.0, date(2024, 2, 29), True, 'Quay, "N"', None),
        ("010", None, 3.0, None, False, " é ", None),
    ]
    with pytest.raises(ValueError, match="no columns"):
        read_seed(spark, path, {"absent": "int"})


def test_seed_drops_malformed_rows_and_type_mismatches(spark, csv_file):
    path = csv_file("n,name", "1,a", "1,a", "2", "3,c,extra", "", "four,d", "5,e")
    assert collect_rows(read_seed(spark, path, tolerance=0.25)) == [
        (1, "a"),
        (1, "a"),
        (5, "e"),
    ]
    assert collect_column(read_seed(spark, path), "n") == ["1", "1", "four", "5"]
    assert read_seed(spark, path, {"n": "string"}).count() == 4


def test_rejected_seed_records_are_reported_with_reason(spark, csv_file):
    path = csv_file("n,name", "1,a", "2", "3,c,extra", 'four,"d, e"', "5,f", "6,g")
    rejected_df = read_rejected_records(spark, path, tolerance=0.25)
    assert collect_rows(rejected_df) == [
        ("2", "wrong number of fields"),
        ("3,c,extra", "wrong number of fields"),
        ('four,"d, e"', "n is not bigint"),
    ]
    assert read_rejected_records(spark, path).count() == 2


def test_lines_after_unclosed_quote_are_reported_as_one_rejected_record(
    spark, csv_file
):
    path = csv_file("n,note,fee", "1,plain,1", '2,"open,2', "3,plain,3")
    (rejected_record,) = collect_column(
        read_rejected_records(spark, path, multi_line=True), "record"
    )
    assert rejected_record.splitlines() == ['2,"open,2', "3,plain,3"]


@pytest.mark.parametrize("line_break", ["\n", "\r\n"])
def test_multi_line_mode_keeps_quoted_line_breaks_within_record(
    warehouse, csv_file, line_break
):
    lines = [
        "n,note,fee",
        '1,"first',
        "",
        '2,""second"",3",2.5',
        "3,plain,1",
        '4,"too',
        'short"',
        "5,,",
    ]
    path = csv_file(line_break.join(lines))
    seed_df = load_seed(path, warehouse.raw, "notes", multi_line=True)
    assert collect_rows(seed_df.orderBy("n")) == [
        (1, 'first\n\n2,"second",3', 2.5),
        (3, "plain", 1.0),
        (5, None, None),
    ]
    assert collect_column(read_seed(warehouse.raw.spark, path), "n") == [3, 5]


def test_free_text_round_trips_through_multi_line_csv_directory(spark, tmp_path):
    notes_df = spark.range(0, 200, numPartitions=3).selectExpr(
        "id", "repeat('é, \"x\"\\n ', 1 + id * 20) AS note"
    )
    notes_df.write.csv(
        str(tmp_path / "notes"), header=True, escape='"', ignoreTrailingWhiteSpace=False
    )
    assert_same_rows(
        read_seed(spark, str(tmp_path / "notes"), multi_line=True), notes_df
    )


def test_load_seed_overwrites_table(spark, warehouse, csv_file):
    for value in ("1", "2"):
        load_seed(csv_file("n", value), warehouse.raw, "lookup")
    assert collect_rows(spark.table(warehouse.raw.qualified("lookup"))) == [(2,)]
