"""Reports on the booking site's request log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.urls import url_host, url_parameter
from tripmart.operators.temporal import as_of_join, aggregate_covering_intervals


def campaign_attribution(ride_requests: DataFrame) -> DataFrame:
    """Aggregate requests, completed rides and their average quoted fare by referrer host and campaign source.

    The log contains exact duplicates, so requests are deduplicated. URLs are parsed first to reduce shuffle size.
    """
    is_completed = F.col("outcome").eqNullSafe("completed")
    requests = ride_requests.select(
        "request_id",
        url_host("referrer_url").alias("referrer_host"),
        url_parameter("landing_url", "utm_source").alias("utm_source"),
        is_completed.alias("is_completed"),
        F.when(is_completed, F.col("quoted_fare")).alias("completed_fare"),
    ).distinct()
    return requests.groupBy("referrer_host", "utm_source").agg(
        F.count("*").alias("n_requests"),
        F.count_if("is_completed").alias("n_completed"),
        (F.count_if("is_completed") / F.count("*")).alias("completion_rate"),
        F.avg("completed_fare").alias("avg_quoted_fare"),
    )


def enrich_rides_as_of_request(
    requests: DataFrame, cab_records: DataFrame, shifts: DataFrame
) -> DataFrame:
    """Deduplicate requests and join each to its cab's registry version and active shifts as of the request time.

    Ties on version timestamp are broken by highest `record_id`. `n_shifts` counts the active shifts, and
    `shift_id` identifies the latest to start, with ties broken by highest ID. Unmatched requests are retained.
    """
    rides = requests.select(
        "request_id", "requested_at", "cab_id", "outcome"
    ).distinct()
    registry_columns = ["record_id", "operator_name", "licence_status"]
    enriched = as_of_join(
        rides, cab_records, "cab_id", "requested_at", "updated_at", registry_columns
    )
    shift = F.struct("started_at", "shift_id")
    coverage = aggregate_covering_intervals(
        requests, shifts, "cab_id", "requested_at", "started_at", "ended_at", shift
    )
    joined = enriched.join(coverage, ["cab_id", "requested_at"], "left")
    return joined.select(
        *enriched.columns,
        "greatest.shift_id",
        F.coalesce("n_covering", F.lit(0)).alias("n_shifts")
    )
