"""Fleet reports built from the licence registry and the meter shift log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.keys import surrogate_key
from tripmart.operators.columns import nullify_empty_strings
from tripmart.operators.deduplication import deduplicate


def get_latest_cab_records(cab_records: DataFrame) -> DataFrame:
    """Return the latest registry record for each cab, breaking ties by latest arrival (highest `record_id`)."""
    return deduplicate(
        cab_records, ["cab_id"], [F.desc_nulls_last("updated_at"), F.desc("record_id")]
    )


def cab_dimension(
    cab_records: DataFrame, zones: DataFrame, cab_shifts: DataFrame
) -> DataFrame:
    """Build one row per registered cab with its surrogate key, current attributes, home borough and shift count."""
    cabs = nullify_empty_strings(
        get_latest_cab_records(cab_records.filter("cab_id IS NOT NULL"))
    )
    shift_counts = cab_shifts.groupBy("cab_id").agg(F.count("*").alias("shift_count"))
    borough_lookup = zones.select(
        F.col("location_id").alias("home_zone"), F.col("borough").alias("home_borough")
    )
    return (
        cabs.join(shift_counts, "cab_id", "left")
        .join(borough_lookup, "home_zone", "left")
        .select(
            "cab_id",
            surrogate_key(["cab_id", "plate"], null_marker="").alias("cab_key"),
            "plate",
            "operator_name",
            "licence_status",
            "home_borough",
            F.coalesce("shift_count", F.lit(0)).alias("shift_count"),
        )
    )
