"""Write assertion failures to tables for manual review."""

from pyspark.sql import DataFrame

from tripmart.identifiers import slugify
from tripmart.quality.suite import Assertion, Models, SuiteReport
from tripmart.session import run_concurrently
from tripmart.sources.warehouse import Layer


def failures_table_name(assertion: Assertion) -> str:
    """Return the name of an assertion's failures table, such as `failed_stg_trips_trip_id_unique`."""
    parts = (
        [assertion.name]
        if assertion.name
        else [assertion.model, assertion.column, assertion.check]
    )
    return slugify(" ".join(["failed", *filter(None, parts)]))


def store_failures(
    report: SuiteReport, models: Models, layer: Layer
) -> dict[str, DataFrame]:
    """Overwrite the table of each assertion with failures and return the stored DataFrames by table name.

    If an assertion failed in a previous run and now has no failures, its table is truncated.
    """
    results = {
        failures_table_name(result.assertion): result for result in report.outcomes
    }
    if len(results) < len(report.outcomes):
        raise ValueError(
            "some assertions would share an evidence table; give them names"
        )

    def write_failures(name: str) -> DataFrame:
        return layer.publish(name, results[name].assertion.evidence(models))

    for name, result in results.items():
        if result.failures == 0 and (table := layer.table(name)).exists():
            layer.publish(name, table.read().limit(0))
    tables_to_write = [name for name, result in results.items() if result.failures]
    return dict(
        zip(
            tables_to_write,
            run_concurrently(layer.spark, write_failures, tables_to_write),
        )
    )
