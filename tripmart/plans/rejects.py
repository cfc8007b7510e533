"""Audit trail for the raw records dropped by staging."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.deduplication import mark_first
from tripmart.plans.staging import DEDUP_KEY, REJECTION_RULES, dedup_order
from tripmart.sources.datasets import RAW_COLUMNS
from tripmart.sources.warehouse import Layer


def rejected_records(raw: DataFrame) -> DataFrame:
    """Return every record dropped by staging, unchanged, with its rejection `reason`.

    Records removed by deduplication are labelled 'duplicate'. The top-ranked record is labelled with the
    first rule it violates, if any. Together, these rows and the clean trips account for every raw record.
    """
    records = mark_first(raw.select(*RAW_COLUMNS), DEDUP_KEY, dedup_order(), "is_best")
    reason = F.when(~F.col("is_best"), "duplicate")
    for rule_name, condition in REJECTION_RULES.items():
        reason = reason.when(F.expr(condition), rule_name)
    return records.select(*RAW_COLUMNS, reason.alias("reason")).filter(
        "reason IS NOT NULL"
    )


def publish_rejected(raw: DataFrame, layer: Layer) -> DataFrame:
    """Overwrite and return the `rejected_trips` table, which quarantines dropped records for review."""
    return layer.publish("rejected_trips", rejected_records(raw))
