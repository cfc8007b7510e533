"""Jobs that publish the trip models: full refresh, build with quality checks, and the scheduled run from files."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.unions import union_all
from tripmart.plans.assertions import TRIP_ASSERTIONS
from tripmart.plans.marts import SUMMARIES, fact_trips
from tripmart.plans.staging import DEDUP_KEY, RAW_TO_STAGED_NAMES, build_staging_query
from tripmart.quality.suite import Assertion, SuiteReport, run_suite
from tripmart.session import run_concurrently, create_small_df
from tripmart.sources.loading import (
    FIRST_MONTH,
    RAW_TRIPS,
    LoadReport,
    load_months,
    raw_table,
)
from tripmart.sources.warehouse import Layer, Warehouse

STAGING_MODEL = "stg_trips"
FACT_MODEL = "fact_trips"
FACT_DATE_COLUMN = "pickup_date"
MARTS = (FACT_MODEL, *SUMMARIES)
MODELS = (STAGING_MODEL, *MARTS)


def publish_staging(raw_table_name: str, layer: Layer) -> DataFrame:
    """Publish a view of the cleaned trips from the catalog table `raw_table_name`."""
    return layer.publish_view(STAGING_MODEL, build_staging_query(raw_table_name))


def publish_fact(staged_df: DataFrame, layer: Layer) -> DataFrame:
    """Rebuild the fact table, clustered by pickup time, and return the published table.

    Each file holds one sorted time range, so a filter on the added `pickup_date` can skip files and pages
    using Parquet statistics. A date column is needed because Spark does not push TIMESTAMP_NTZ predicates
    down to Parquet. Range partitioning uses the full trip key, which is unique, so partitions stay
    balanced even when trips are skewed towards one day or timestamp.
    """
    trip_key = [RAW_TO_STAGED_NAMES[name] for name in DEDUP_KEY]
    fact_df = fact_trips(
        staged_df.repartitionByRange(*trip_key).sortWithinPartitions("pickup_datetime")
    )
    return layer.publish(
        FACT_MODEL,
        fact_df.withColumn(FACT_DATE_COLUMN, F.col("pickup_datetime").cast("date")),
    )


def read_fact_days(
    layer: Layer, start_date: date, end_date: date | None = None
) -> DataFrame:
    """Read the fact rows from `start_date` through `end_date` inclusive, or for `start_date` alone by default."""
    return (
        layer.table(FACT_MODEL)
        .read()
        .filter(F.col(FACT_DATE_COLUMN).between(start_date, end_date or start_date))
    )


def publish_summary(name: str, trips_df: DataFrame, layer: Layer) -> DataFrame:
    """Rebuild one summary from staged or fact trips, and return the published table in its sort order."""
    spec = SUMMARIES[name]
    return layer.publish(name, spec.compute(trips_df)).orderBy(*spec.sort_keys())


def publish_marts(staged_df: DataFrame, layer: Layer) -> dict[str, DataFrame]:
    """Rebuild all four marts. A mart that fails to rebuild keeps its previous contents.

    Staging is evaluated once, for the fact table. The summaries then run concurrently on a few of its columns.
    """
    fact_df = publish_fact(staged_df, layer)
    summary_dfs = run_concurrently(
        layer.spark, lambda name: publish_summary(name, fact_df, layer), SUMMARIES
    )
    return dict(zip(MARTS, [fact_df, *summary_dfs]))


def refresh(raw_table_name: str, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Publish the staging view and rebuild the marts. Idempotent and safe to retry after an interruption."""
    staged_df = publish_staging(raw_table_name, warehouse.staging)
    return {STAGING_MODEL: staged_df} | publish_marts(staged_df, warehouse.final)


def describe_models(warehouse: Warehouse, models: Sequence[str] = MODELS) -> DataFrame:
    """Return the layer, materialization, row count and trip count of each model as registered in the catalog."""
    spark = warehouse.final.spark
    stats_dfs = []
    for model in models:
        layer_name, layer = (
            ("final", warehouse.final)
            if model in MARTS
            else ("staging", warehouse.staging)
        )
        table_name = layer.qualified(model)
        trip_count = (
            F.sum(SUMMARIES[model].trip_count) if model in SUMMARIES else F.count("*")
        )
        stats_df = spark.table(table_name).agg(
            F.lit(model).alias("model"),
            F.lit(layer_name).alias("layer"),
            F.lit(
                "view"
                if spark.catalog.getTable(table_name).tableType == "VIEW"
                else "table"
            ).alias("stored_as"),
            F.count("*").alias("row_count"),
            F.coalesce(trip_count, F.lit(0)).alias("trips"),
        )
        stats_dfs.append(stats_df)
    return union_all(stats_dfs)


@dataclass(frozen=True)
class BuildReport:
    """Assertion results for the models that were built. A model without a row count was skipped."""

    checks: SuiteReport

    @property
    def has_errors(self) -> bool:
        return self.checks.has_errors

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = []
        for model in MODELS:
            statuses = [
                outcome.status
                for outcome in self.checks.outcomes
                if outcome.assertion.model == model
            ]
            if model in self.checks.row_counts:
                status = next(
                    (
                        severity
                        for severity in ("error", "warn")
                        if severity in statuses
                    ),
                    "pass",
                )
                rows.append(
                    (
                        model,
                        status,
                        len(statuses) - statuses.count("pass"),
                        self.checks.row_counts[model],
                    )
                )
            else:
                rows.append((model, "skipped", None, None))
        return create_small_df(
            spark,
            rows,
            "model string, status string, failed_assertions bigint, row_count bigint",
        )


def build(
    raw_table_name: str,
    warehouse: Warehouse,
    assertions: Sequence[Assertion] = TRIP_ASSERTIONS,
) -> BuildReport:
    """Build and test the models in dependency order. An error-level failure in staging skips all marts.

    A model that fails its own assertions is not rolled back, and does not block other marts if it is a mart.
    """
    models = {STAGING_MODEL: publish_staging(raw_table_name, warehouse.staging)}
    staging_report = run_suite(
        models,
        [rule for rule in assertions if rule.model == STAGING_MODEL],
        [STAGING_MODEL],
    )
    if staging_report.has_errors:
        return BuildReport(staging_report)
    models |= publish_marts(models[STAGING_MODEL], warehouse.final)
    marts_report = run_suite(
        models, [rule for rule in assertions if rule.model != STAGING_MODEL], MARTS
    )
    return BuildReport(
        SuiteReport(
            [*staging_report.outcomes, *marts_report.outcomes],
            {**staging_report.row_counts, **marts_report.row_counts},
        )
    )


@dataclass(frozen=True)
class RunReport:
    load: LoadReport
    checks: SuiteReport
    models: dict[str, DataFrame]


def run_from_files(
    landing_dir: str,
    warehouse: Warehouse,
    first_month: str = FIRST_MONTH,
    last_month: str | None = None,
    assertions: Sequence[Assertion] = TRIP_ASSERTIONS,
    quiet_period: timedelta | None = None,
) -> RunReport:
    """Run the scheduled pipeline: load new monthly files, refresh the models and evaluate the assertions.

    Corrupt files and failed assertions are reported without failing the run. Every stage is idempotent,
    so a run interrupted at any point can simply be restarted.
    """
    load_report = load_months(
        landing_dir, raw_table(warehouse), first_month, last_month, quiet=quiet_period
    )
    models = refresh(warehouse.raw.register(RAW_TRIPS), warehouse)
    return RunReport(load_report, run_suite(models, assertions), models)
