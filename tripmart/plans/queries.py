"""Queries that build the trip models from the tables in a data directory. Each takes (spark, data_dir).

Queries that persist output write to a new warehouse in the session's shared scratch directory and
return the data read back from it.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.operators.unions import union_all
from tripmart.plans import build, editions, marts, staging, star
from tripmart.plans.assertions import POLICIES, TRIP_ASSERTIONS
from tripmart.plans.history import Scd2HistoryTable
from tripmart.plans.incremental import IncrementalFact
from tripmart.plans.outliers import publish_outliers
from tripmart.plans.refunds import reconcile_refunds
from tripmart.plans.rejects import publish_rejected
from tripmart.quality.suite import run_suite
from tripmart.session import run_concurrently
from tripmart.sources.datasets import RAW_COLUMNS, read_table
from tripmart.sources.queries import register_raw_trips
from tripmart.sources.warehouse import Warehouse

# The last source month of the first published year.
YEAR_END_MONTH = "2024-12"


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged trips for downstream queries, without persisting or publishing anything."""
    return staging.stage_trips(read_table(spark, data_dir, "raw_trips"))


def clean_trips_between(
    spark: SparkSession, data_dir: str, start: date, end: date
) -> DataFrame:
    """Return `clean_trips` for pickup dates in [`start`, `end`), scanning only that range of the raw table."""
    return staging.stage_trips(
        staging.filter_by_pickup_date(
            read_table(spark, data_dir, "raw_trips"), start, end
        )
    )


def staging_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the staging view, with one typed and enriched row per clean trip."""
    warehouse = Warehouse.scratch(spark)
    return build.publish_staging(
        register_raw_trips(warehouse, data_dir), warehouse.staging
    )


def monthly_trips_from_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean trips per pickup month by querying the published view in SQL, as an analyst would."""
    warehouse = Warehouse.scratch(spark)
    build.publish_staging(register_raw_trips(warehouse, data_dir), warehouse.staging)
    view = warehouse.staging.qualified(build.STAGING_MODEL)
    return spark.sql(
        f"SELECT pickup_year, pickup_month, count(*) AS total_trips FROM {view} GROUP BY ALL"
    )


def fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the fact table: every clean trip with its metrics and labels."""
    return build.publish_fact(
        clean_trips(spark, data_dir), Warehouse.scratch(spark).final
    ).drop(build.FACT_DATE_COLUMN)


def daily_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the daily mart, sorted by date descending."""
    return build.publish_summary(
        "daily_summary", clean_trips(spark, data_dir), Warehouse.scratch(spark).final
    )


def hourly_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the hourly mart, sorted by hour ascending."""
    return build.publish_summary(
        "hourly_patterns", clean_trips(spark, data_dir), Warehouse.scratch(spark).final
    )


def zone_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the zone mart, sorted by trip count descending."""
    return build.publish_summary(
        "zone_analysis", clean_trips(spark, data_dir), Warehouse.scratch(spark).final
    )


def stored_mart_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four marts from staged trips not backed by a catalog table, and return their row counts."""
    tables = build.publish_marts(
        clean_trips(spark, data_dir), Warehouse.scratch(spark).final
    )
    row_count = F.count("*").alias("row_count")
    return union_all(
        [df.agg(F.lit(name).alias("model"), row_count) for name, df in tables.items()]
    )


def summary_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row position of each day, hour and zone in its summary's output order."""
    published = build.publish_marts(
        clean_trips(spark, data_dir), Warehouse.scratch(spark).final
    )
    position_dfs = []
    for name in marts.SUMMARIES:
        df = published[name].withColumn("_delivered", F.monotonically_increasing_id())
        position = F.row_number().over(Window.orderBy("_delivered")).cast("bigint")
        row_key = F.col(df.columns[0]).cast("string")
        position_dfs.append(
            df.select(
                F.lit(name).alias("model"),
                position.alias("position"),
                row_key.alias("row_key"),
            )
        )
    return union_all(position_dfs)


def refreshed_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh and describe the five published models."""
    warehouse = Warehouse.scratch(spark)
    build.refresh(register_raw_trips(warehouse, data_dir), warehouse)
    return build.describe_models(warehouse)


def assertion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the models and report the failures for each assertion in `TRIP_ASSERTIONS`."""
    warehouse = Warehouse.scratch(spark)
    models = build.refresh(register_raw_trips(warehouse, data_dir), warehouse)
    report = run_suite(models, TRIP_ASSERTIONS).to_frame(spark)
    return report.withColumn(
        "status", F.expr("IF(status = 'pass', 'pass', 'fail')")
    ).drop("problem")


def builds_by_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test the models under the strict and lenient policies, each in its own empty warehouse."""

    def build_with_policy(policy: str) -> DataFrame:
        warehouse = Warehouse.scratch(spark)
        report = build.build(
            register_raw_trips(warehouse, data_dir),
            warehouse,
            POLICIES[policy](TRIP_ASSERTIONS),
        )
        return report.to_frame(spark).select(F.lit(policy).alias("policy"), "*")

    return union_all(list(run_concurrently(spark, build_with_policy, POLICIES)))


def merged_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge three batches into an incremental fact table: the first year's files, later files, then reissues."""
    raw = read_table(spark, data_dir, "raw_trips")
    is_first_year = F.col("source_month") <= YEAR_END_MONTH
    fact = IncrementalFact(Warehouse.scratch(spark).final, grain="month")
    for batch in (
        raw.filter(is_first_year),
        raw.filter(~is_first_year),
        read_table(spark, data_dir, "reissued_trips"),
    ):
        fact.merge(batch)
    return fact.read()


def reissue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the marts from the original files, supersede those with the reissued files, and return the changes."""
    warehouse = Warehouse.scratch(spark)
    editions.publish_edition(
        warehouse, "first", read_table(spark, data_dir, "raw_trips")
    )
    return editions.apply_reissue(
        warehouse, "reissue", read_table(spark, data_dir, "reissued_trips")
    )


def star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and validate the star schema for 2024 and 2025, and return the trips joined to their dimensions."""
    layer = Warehouse.scratch(spark).final
    zones = read_table(spark, data_dir, "zones")
    star.publish_star(
        clean_trips(spark, data_dir), zones, layer, "2024-01-01", "2026-01-01"
    )
    return star.read_star(layer)


def cab_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cab registry in two batches and return each cab's SCD Type 2 history."""
    records = read_table(spark, data_dir, "cab_records")
    tracked_columns = ["plate", "operator_name", "licence_status", "home_zone"]
    layer = Warehouse.scratch(spark).final
    history = Scd2HistoryTable(
        layer,
        "cab_history",
        "cab_id",
        "updated_at",
        tracked_columns,
        "record_id desc",
        ["record_id"],
        8,
    )
    is_first_batch = F.col("record_id") <= (
        records.agg(F.avg("record_id")).first()[0] or 0
    )
    for batch in (records.filter(is_first_batch), records.filter(~is_first_batch)):
        history.add(batch)
    return history.read()


def rejected_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw records dropped by staging, with their rejection reasons, for review."""
    return publish_rejected(
        read_table(spark, data_dir, "raw_trips"), Warehouse.scratch(spark).staging
    )


def daily_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily revenue net of refunds, and store unmatched refunds for review."""
    return reconcile_refunds(
        read_table(spark, data_dir, "raw_trips"), Warehouse.scratch(spark)
    )


def outlier_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the clean trips whose price, distance or speed is an outlier for their route, for review."""
    return publish_outliers(
        clean_trips(spark, data_dir), Warehouse.scratch(spark).staging
    )


def trips_with_copy_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated trips, valid or not, with the number of raw records for each."""
    return staging.deduplicate_trips_with_counts(
        read_table(spark, data_dir, "raw_trips")
    )


def typed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated trips with staging column names and types, before validation."""
    return staging.select_staging_columns(
        staging.deduplicate_trips(read_table(spark, data_dir, "raw_trips")),
        staging.TYPED_COLUMNS,
    )


def valid_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records that pass validation, including duplicates."""
    return staging.filter_valid_records(
        read_table(spark, data_dir, "raw_trips")
    ).select(*RAW_COLUMNS)


def record_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw record's duration in minute boundaries crossed; negative if dropoff precedes pickup."""
    return _derive_staging_columns(
        spark,
        data_dir,
        ["tpep_pickup_datetime", "tpep_dropoff_datetime"],
        ["trip_duration_minutes"],
    )


def record_calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw record's pickup hour, day, month and year."""
    return _derive_staging_columns(
        spark, data_dir, ["tpep_pickup_datetime"], list(staging.CALENDAR_COLUMNS)
    )


def record_tip_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw record's tip as a percentage of its pre-tip total."""
    return _derive_staging_columns(
        spark, data_dir, ["tip_amount", "total_amount"], ["tip_percentage"]
    )


def record_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw record's average speed, or 0 if its duration in minutes is not positive."""
    return _derive_staging_columns(
        spark,
        data_dir,
        ["trip_distance"],
        ["trip_duration_minutes", "average_speed_mph"],
    )


def trips_by_distance_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean trips per distance category, with the min and max distance in miles."""
    return _summarize_by_label(
        spark, data_dir, "distance_category", F.col("trip_distance"), "miles"
    )


def trips_by_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean trips per time-of-day label, with the min and max pickup hour."""
    return _summarize_by_label(
        spark, data_dir, "time_of_day", F.hour("pickup_datetime").cast("bigint"), "hour"
    )


def trips_by_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean trips per day type, with the min and max ISO weekday (Monday is 1)."""
    return _summarize_by_label(
        spark,
        data_dir,
        "day_type",
        F.weekday("pickup_datetime").cast("bigint") + 1,
        "weekday",
    )


def _derive_staging_columns(
    spark: SparkSession,
    data_dir: str,
    raw_columns: list[str],
    derived_columns: list[str],
) -> DataFrame:
    columns = {name: name for name in raw_columns} | {
        name: staging.STAGED_COLUMNS[name] for name in derived_columns
    }
    return staging.select_staging_columns(
        read_table(spark, data_dir, "raw_trips"), columns
    )


def _summarize_by_label(
    spark: SparkSession, data_dir: str, label_column: str, measure: Column, unit: str
) -> DataFrame:
    grouped = marts.fact_trips(clean_trips(spark, data_dir)).groupBy(label_column)
    return grouped.agg(
        F.count("*").alias("total_trips"),
        F.min(measure).alias(f"min_{unit}"),
        F.max(measure).alias(f"max_{unit}"),
    )
