"""As-of and interval joins that avoid a Cartesian product per join key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.times import to_epoch_micros
from tripmart.identifiers import named
from tripmart.scratch import materialize

# Keys with more intervals than this in one time bin use the interval tree instead of a join. Results are unaffected.
MOST_PAIRED = 64
# Each half of an interval tree node is split into 2^12 spans, which are aggregated in parallel.
_SPAN_BITS = 12


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    time_col: str,
    since: str,
    values: Sequence[str],
    span_days: int = 32,
) -> DataFrame:
    """Join each event to the `values` of its key's latest version with `since` <= `time_col`.

    Ties are broken by the greatest `values`, compared in order. They are null if no version matches, as with
    a null key or timestamp. To spread a hot key across tasks, both sides are unioned and sorted per key and
    span of `span_days` days, and the latest version from earlier spans is carried forward into each span.
    """

    def to_timeline(
        df: DataFrame, ts_col: str, name: str, payload: Column
    ) -> DataFrame:
        span = F.floor(F.unix_date(named(ts_col).cast("date")) / span_days)
        return df.select(
            named(key).alias("key"),
            span.alias("span"),
            named(ts_col).alias("time"),
            payload.alias(name),
        )

    version_struct = F.struct(named(since).alias("_since"), *map(named, values))
    version_timeline = to_timeline(
        versions.dropna(subset=[key, since]), since, "version", version_struct
    )
    can_match = named(key).isNotNull() & named(time_col).isNotNull()
    event_timeline = to_timeline(
        events.filter(can_match),
        time_col,
        "event",
        F.struct(*map(named, events.columns)),
    )
    timeline = version_timeline.unionByName(event_timeline, allowMissingColumns=True)

    latest_per_span = timeline.groupBy("key", "span").agg(
        F.max("version").alias("version")
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("span")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_forward = latest_per_span.select(
        "key", "span", F.max("version").over(preceding_window).alias("inherited")
    )
    span_window = Window.partitionBy("key", "span").orderBy("time")
    filled = timeline.join(carried_forward, ["key", "span"]).withColumn(
        "version", F.coalesce(F.max("version").over(span_window), "inherited")
    )
    matched = filled.filter("event IS NOT NULL").select(
        "event.*", *(F.col("version")[col].alias(col) for col in values)
    )
    return matched.unionByName(events.filter(~can_match), allowMissingColumns=True)


def interval_join(
    events: DataFrame,
    intervals: DataFrame,
    key: str,
    time_col: str,
    start: str,
    end: str,
) -> DataFrame:
    """Join events to intervals on `key` where `start` <= `time_col` < `end`. `key` must be the only shared column.

    Time is binned at widths of 1 day, 16 days, 256 days and so on. Each interval is assigned to one or two
    bins of the smallest width that fits its duration, and each event probes its own bin at every width in use.
    """
    binned = _explode_to_time_bins(intervals, start, end)
    widths = [row[0] for row in binned.select("_width").distinct().collect()]
    probes = events.withColumn(
        "_width", F.explode(F.lit(widths).cast("array<bigint>"))
    ).withColumn("_cell", _cell(time_col))
    joined = probes.join(binned, [key, "_width", "_cell"]).filter(
        (named(start) <= named(time_col)) & (named(time_col) < named(end))
    )
    return joined.drop("_width", "_cell")


def aggregate_covering_intervals(
    events: DataFrame,
    intervals: DataFrame,
    key: str,
    time_col: str,
    start: str,
    end: str,
    value: Column,
) -> DataFrame:
    """Return the interval count (`n_covering`) and maximum `value` (`greatest`) per matched `key` and `time_col`.

    Equivalent to aggregating `interval_join` on TIMESTAMP_NTZ columns, but the cost stays linear in the input
    size even if thousands of a key's intervals overlap, because such hot keys use an interval tree instead.
    """
    event_times = (
        events.select(named(key).alias("key"), named(time_col).alias("moment"))
        .dropna()
        .distinct()
    )
    periods = intervals.select(named(key), named(start), named(end), value).toDF(
        "key", "since", "until", "value"
    )
    periods = periods.filter("key IS NOT NULL AND since < until")
    bin_counts = (
        _explode_to_time_bins(periods, "since", "until")
        .groupBy("key", "_width", "_cell")
        .count()
    )
    hot_keys = materialize(
        bin_counts.filter(F.col("count") > MOST_PAIRED).select("key").distinct(),
        "crowded-keys",
    )

    joined = interval_join(
        event_times,
        periods.join(hot_keys, "key", "anti"),
        "key",
        "moment",
        "since",
        "until",
    )
    partials = joined.selectExpr("key", "moment", "1L AS n", "value")
    if not hot_keys.isEmpty():
        partials = partials.unionByName(
            _aggregate_by_tree_level(
                *(df.join(hot_keys, "key", "semi") for df in (event_times, periods))
            )
        )
    return (
        partials.groupBy("key", "moment")
        .agg(F.sum("n"), F.max("value"))
        .toDF(key, time_col, "n_covering", "greatest")
    )


def _explode_to_time_bins(intervals: DataFrame, start: str, end: str) -> DataFrame:
    days = (
        F.unix_date(named(end).cast("date")) - F.unix_date(named(start).cast("date"))
    ).cast("bigint")
    bin_width = F.pow(16, F.ceil(F.log(16.0, F.greatest(days, F.lit(1))))).cast(
        "bigint"
    )
    with_width = intervals.filter(named(start) < named(end)).withColumn(
        "_width", bin_width
    )
    return with_width.withColumn(
        "_cell", F.explode(F.sequence(_cell(start), _cell(end)))
    )


def _cell(time_col: str) -> Column:
    return F.floor(F.unix_date(named(time_col).cast("date")) / F.col("_width"))


def _aggregate_by_tree_level(event_times: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the count `n` and maximum `value` of covering intervals per event time and centred interval tree level.

    The time axis is bisected recursively, and each interval belongs to the first node whose midpoint it crosses.
    It covers the left half from its start onwards and the right half up to its end, so each half reduces to a
    running aggregate towards the midpoint.
    """
    bounds = intervals.withColumns(
        {"first": to_epoch_micros("since"), "last": to_epoch_micros("until") - 1}
    )
    level_expr = "length(bin(first ^ last)) - 1 AS level"
    endpoints = bounds.selectExpr(
        "key",
        "value",
        level_expr,
        "explode(array_distinct(array(first, last))) AS micros",
    )
    levels = [row.level for row in endpoints.select("level").distinct().collect()]
    endpoints = endpoints.groupBy("key", "level", "micros").agg(
        F.count("*").alias("n"), F.max("value").alias("value")
    )
    probes = event_times.select(
        "*",
        to_epoch_micros("moment").alias("micros"),
        F.explode(F.lit(levels)).alias("level"),
    )

    # Bit 63 is the sign bit: unlike the others, it is set before the midpoint and clear after it.
    position_expr = "IF(getbit(micros, level) = IF(level = 63, 1, 0), micros, ~micros)"
    timeline = endpoints.unionByName(probes, allowMissingColumns=True).selectExpr(
        "*",
        "shiftright(micros, level) AS half",
        f"{position_expr} AS place",
        f"shiftright({position_expr}, greatest(level - {_SPAN_BITS}, 0)) AS span",
    )

    def aggregate_over(window: Window) -> dict[str, Column]:
        return {"n": F.sum("n").over(window), "value": F.max("value").over(window)}

    half_keys = ["key", "level", "half"]
    span_totals = timeline.groupBy(*half_keys, "span").agg(
        F.sum("n").alias("n"), F.max("value").alias("value")
    )
    preceding_window = (
        Window.partitionBy(*half_keys)
        .orderBy("span")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Aggregates carried forward from earlier spans have a null `place`, so they sort first in each span.
    timeline = timeline.unionByName(
        span_totals.withColumns(aggregate_over(preceding_window)),
        allowMissingColumns=True,
    )
    cumulative = timeline.withColumns(
        aggregate_over(Window.partitionBy(*half_keys, "span").orderBy("place"))
    )
    return cumulative.filter("moment IS NOT NULL AND n > 0").select(
        "key", "moment", "n", "value"
    )
