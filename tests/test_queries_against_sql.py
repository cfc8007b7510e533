"""Check that every query expressible in SQL returns the same columns, types and rows as DuckDB."""

import re

import pytest

from tests.support import assert_matches_sql, executed_plans
from tripmart.functions import duckdb_sql as functions_sql
from tripmart.functions import queries as functions
from tripmart.operators import duckdb_sql as operators_sql
from tripmart.operators import queries as operators
from tripmart.plans import duckdb_sql as plans_sql
from tripmart.plans import queries as plans
from tripmart.quality import duckdb_sql as quality_sql
from tripmart.quality import queries as quality
from tripmart.reports import duckdb_sql as reports_sql
from tripmart.reports import queries as reports
from tripmart.sources import duckdb_sql as sources_sql
from tripmart.sources import queries as sources

SQL_BY_QUERY = {
    sources.raw_trip_records: sources_sql.RAW_TRIP_RECORDS_SQL,
    sources.conformed_landing_rows: sources_sql.CONFORMED_LANDING_ROWS_SQL,
    sources.quarantined_values: sources_sql.REJECTED_VALUES_SQL,
    plans.staging_view: plans_sql.STAGED_TRIPS,
    plans.fact_table: plans_sql.FACT_TRIPS,
    plans.daily_table: plans_sql.DAILY_SUMMARY,
    plans.hourly_table: plans_sql.HOURLY_PATTERNS,
    plans.zone_table: plans_sql.ZONE_ANALYSIS,
    plans.refreshed_models: plans_sql.MODEL_SIZES,
    plans.assertion_report: plans_sql.ASSERTION_FAILURES,
    plans.builds_by_policy: plans_sql.BUILDS_BY_POLICY,
    plans.merged_fact_table: plans_sql.MERGED_FACT_TRIPS,
    plans.reissue_changes: plans_sql.REISSUE_CHANGES,
    plans.star_schema: plans_sql.STAR_TRIPS,
    plans.cab_history: plans_sql.CAB_HISTORY,
    plans.rejected_table: plans_sql.REJECTED_RECORDS,
    plans.daily_net_revenue: plans_sql.DAILY_NET_REVENUE,
    plans.outlier_table: plans_sql.ROUTE_OUTLIERS,
    plans.monthly_trips_from_view: plans_sql.MONTHLY_TRIPS,
    plans.stored_mart_sizes: plans_sql.MART_SIZES,
    plans.summary_positions: plans_sql.SUMMARY_POSITIONS,
    plans.trips_with_copy_counts: plans_sql.TRIPS_WITH_COPY_COUNTS,
    plans.typed_trips: plans_sql.TYPED_TRIPS,
    plans.valid_raw_records: plans_sql.VALID_RAW_RECORDS,
    plans.record_durations: plans_sql.RECORD_DURATIONS,
    plans.record_calendar_parts: plans_sql.RECORD_CALENDAR_PARTS,
    plans.record_tip_percentages: plans_sql.RECORD_TIP_PERCENTAGES,
    plans.record_speeds: plans_sql.RECORD_SPEEDS,
    plans.trips_by_distance_category: plans_sql.TRIPS_BY_DISTANCE_CATEGORY,
    plans.trips_by_time_of_day: plans_sql.TRIPS_BY_TIME_OF_DAY,
    plans.trips_by_day_type: plans_sql.TRIPS_BY_DAY_TYPE,
    operators.record_numbers: operators_sql.RECORD_NUMBERS,
    operators.shift_log_hours: operators_sql.SHIFT_LOG_HOURS,
    operators.anonymous_registry: operators_sql.ANONYMOUS_REGISTRY,
    operators.registry_without_empty_text: operators_sql.REGISTRY_WITHOUT_EMPTY_TEXT,
    operators.current_cab_records: operators_sql.CURRENT_CAB_RECORDS,
    operators.commonest_dropoff_zones: operators_sql.COMMONEST_DROPOFF_ZONES,
    operators.takings_by_vendor: operators_sql.TAKINGS_BY_VENDOR,
    operators.payment_counts: operators_sql.PAYMENT_COUNTS,
    operators.fleet_by_fuel: operators_sql.FLEET_BY_FUEL,
    operators.paid_records_of_all_sources: operators_sql.PAID_RECORDS_OF_ALL_SOURCES,
    operators.shift_counters: operators_sql.SHIFT_COUNTERS,
    operators.registry_fields: operators_sql.REGISTRY_FIELDS,
    functions.record_keys: functions_sql.RECORD_KEYS,
    functions.record_times: functions_sql.RECORD_TIMES,
    functions.surcharges: functions_sql.SURCHARGES,
    functions.net_amounts: functions_sql.NET_AMOUNTS,
    functions.unit_fares: functions_sql.UNIT_FARES,
    functions.fare_histogram: functions_sql.FARE_HISTOGRAM,
    functions.request_distances: functions_sql.REQUEST_DISTANCES,
    functions.referrer_hosts: functions_sql.REFERRER_HOSTS,
    functions.landing_paths: functions_sql.LANDING_PATHS,
    functions.campaign_parameters: functions_sql.CAMPAIGN_PARAMETERS,
    quality.shared_trip_ids: quality_sql.SHARED_TRIP_IDS,
    quality.records_without_pickup_zone: quality_sql.RECORDS_WITHOUT_PICKUP_ZONE,
    quality.unknown_codes: quality_sql.UNKNOWN_CODES,
    quality.impossible_tips: quality_sql.IMPOSSIBLE_TIPS,
    quality.vendors_without_passenger_counts: quality_sql.VENDORS_WITHOUT_PASSENGER_COUNTS,
    quality.totals_that_do_not_add_up: quality_sql.TOTALS_THAT_DO_NOT_ADD_UP,
    quality.forbidden_tariffs: quality_sql.FORBIDDEN_TARIFFS,
    quality.constant_passenger_counts: quality_sql.CONSTANT_PASSENGER_COUNTS,
    quality.blank_operator_names: quality_sql.BLANK_OPERATOR_NAMES,
    quality.sparse_passenger_counts: quality_sql.SPARSE_PASSENGER_COUNTS,
    quality.idle_cabs: quality_sql.IDLE_CABS,
    quality.repeated_trip_id_fields: quality_sql.REPEATED_TRIP_ID_FIELDS,
    quality.rides_by_unlicensed_cabs: quality_sql.RIDES_BY_UNLICENSED_CABS,
    quality.reissue_row_counts: quality_sql.REISSUE_ROW_COUNTS,
    quality.reissue_growth: quality_sql.REISSUE_GROWTH,
    quality.reissue_differences: quality_sql.REISSUE_DIFFERENCES,
    quality.reissue_zone_frequencies: quality_sql.REISSUE_ZONE_FREQUENCIES,
    quality.request_id_breaks: quality_sql.REQUEST_ID_BREAKS,
    quality.zone_day_breaks: quality_sql.ZONE_DAY_BREAKS,
    quality.overlapping_shifts: quality_sql.OVERLAPPING_SHIFTS,
    quality.shared_receipt_numbers: quality_sql.SHARED_RECEIPT_NUMBERS,
    quality.odometer_jumps: quality_sql.ODOMETER_JUMPS,
    quality.graded_source_checks: quality_sql.GRADED_SOURCE_CHECKS,
    quality.stored_source_failures: quality_sql.STORED_SOURCE_FAILURES,
    reports.restated_days: reports_sql.RESTATED_DAYS_SQL,
    reports.late_arrivals: reports_sql.LATE_ARRIVALS,
    reports.column_profile: reports_sql.COLUMN_PROFILE,
    reports.cab_dimension: reports_sql.CAB_DIMENSION_SQL,
    reports.daily_calendar: reports_sql.DAILY_CALENDAR,
    reports.segment_summary: reports_sql.SEGMENT_SUMMARY,
    reports.monthly_zone_trend: reports_sql.MONTHLY_ZONE_TREND,
    reports.top_routes: reports_sql.TOP_ROUTES,
    reports.borough_flows: reports_sql.BOROUGH_FLOWS,
    reports.route_detours: reports_sql.ROUTE_DETOURS,
    reports.charge_breakdown: reports_sql.CHARGE_BREAKDOWN,
    reports.campaign_attribution: reports_sql.CAMPAIGN_ATTRIBUTION_SQL,
    reports.ride_facts: reports_sql.RIDE_FACTS_SQL,
    reports.hourly_traffic: reports_sql.HOURLY_TRAFFIC_SQL,
    reports.demand_incidents: reports_sql.DEMAND_INCIDENTS_SQL,
    reports.frequent_routes: reports_sql.FREQUENT_ROUTES_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    """Also check that no plan executed by the query uses a Python UDF, Cartesian product or nested loop join."""
    with executed_plans(spark) as physical_plans:
        assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)
    assert physical_plans and not re.search(
        "EvalPython|InArrow|InPandas|Cartesian|NestedLoop", "".join(physical_plans)
    )
