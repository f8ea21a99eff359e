"""Operational metrics: five-minute rollups, alarms, activity, percentiles, lateness.

Every operator is a hash aggregate on (window, series); the gaps-and-islands
steps run on those aggregates, whose size is bounded by time span / 5 minutes
per series, not by the number of points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from detframe.functions.maps import render_dimensions

PERIOD_SECONDS = 300
PERIOD = "5 minutes"

# Dashboard statistic of each metric; every other metric is summed.
AVERAGE_METRICS = ["ExecutionTime", "ModelLatency", "Invocation5XXErrors"]
MAXIMUM_METRICS = ["ProcessedImages", "ProcessedAnnotations", "FailedImages", "AvgFileSize"]
LATENCY_METRICS = ["Latency", "ModelLatency", "Duration"]

POINT_COLUMNS = ["ts", "received_at", "namespace", "metric_name", "dimensions", "value", "unit"]


def distinct_points(points: DataFrame) -> DataFrame:
    """Identical points once; adds the rendered ``dims`` series key."""
    keyed = points.withColumn("dims", render_dimensions(F.col("dimensions")))
    return keyed.dropDuplicates(["ts", "received_at", "namespace", "metric_name", "dims", "value", "unit"])


def window_start(ts: Column) -> Column:
    return F.window(ts, PERIOD).start


def statistic(metric: Column) -> Column:
    return (F.when(metric.isin(AVERAGE_METRICS), "Average")
            .when(metric.isin(MAXIMUM_METRICS), "Maximum").otherwise("Sum"))


def rollup_aggregates(points: DataFrame) -> DataFrame:
    """Per window and series: sum, average, maximum and count of the points."""
    return points.groupBy(window_start(F.col("ts")).alias("window_start"), "namespace", "metric_name", F.col("dims").alias("dimensions")).agg(
        F.sum("value").alias("_sum"), F.avg("value").alias("_avg"), F.max("value").alias("_max"),
        F.count(F.lit(1)).alias("n_points"))


def pick_statistic(aggs: DataFrame) -> DataFrame:
    stat = statistic(F.col("metric_name"))
    value = F.when(stat == "Average", F.col("_avg")).when(stat == "Maximum", F.col("_max")).otherwise(F.col("_sum"))
    return aggs.select("window_start", "namespace", "metric_name", "dimensions", stat.alias("statistic"),
                       value.alias("value"), "n_points")


def metric_rollup(points: DataFrame) -> DataFrame:
    """Tumbling five-minute aggregates per series with each metric's statistic."""
    return pick_statistic(rollup_aggregates(distinct_points(points)))


def error_sums(points: DataFrame, metric: str = "Invocation5XXErrors", dimension: str = "EndpointName") -> DataFrame:
    errors = distinct_points(points).where(F.col("metric_name") == metric)
    return errors.groupBy(F.try_element_at("dimensions", F.lit(dimension)).alias("endpoint_name"),
                          window_start(F.col("ts")).alias("window_start")).agg(F.sum("value").alias("errors"))


def islands(windows: DataFrame, key: str) -> DataFrame:
    """Maximal runs of consecutive five-minute windows per key: (key, since, last, n)."""
    index = (F.unix_seconds("window_start") / PERIOD_SECONDS).cast("bigint")
    order = Window.partitionBy(key).orderBy("window_start")
    grouped = windows.select(key, "window_start").distinct().withColumn("_grp", index - F.row_number().over(order))
    return grouped.groupBy(key, "_grp").agg(F.min("window_start").alias("since"), F.max("window_start").alias("last"),
                                            F.count(F.lit(1)).alias("n_windows")).drop("_grp")


def alarm_transitions(sums: DataFrame, threshold: float = 1.0) -> DataFrame:
    """ALARM at the first breaching window of each run, OK at the window after its last.

    Missing windows do not breach, so a run ends at the first window without
    a breaching sum whether or not it has data.
    """
    runs = islands(sums.where(F.col("errors") >= threshold), "endpoint_name")
    alarm = runs.select("endpoint_name", F.col("since").alias("window_start"), F.lit("ALARM").alias("state"))
    ok = runs.select("endpoint_name", (F.col("last") + F.expr(f"INTERVAL {PERIOD_SECONDS} SECONDS")).alias("window_start"),
                     F.lit("OK").alias("state"))
    return alarm.unionByName(ok)


def metric_alarms(points: DataFrame, threshold: float = 1.0) -> DataFrame:
    return alarm_transitions(error_sums(points), threshold)


def sustained_activity(points: DataFrame, duration_seconds: int = 6 * 3600, namespace: str = "Detector/Endpoint",
                       metric: str = "Invocations") -> DataFrame:
    """Runs of consecutive active windows lasting at least ``duration_seconds``."""
    active = points.where((F.col("namespace") == namespace) & (F.col("metric_name") == metric) & (F.col("value") >= 0)).select(
        F.try_element_at("dimensions", F.lit("EndpointName")).alias("endpoint_name"), window_start(F.col("ts")).alias("window_start"))
    runs = islands(active, "endpoint_name")
    needed = -(-duration_seconds // PERIOD_SECONDS)
    return runs.where(F.col("n_windows") >= needed).select(
        "endpoint_name", "since", (F.col("last") + F.expr(f"INTERVAL {PERIOD_SECONDS} SECONDS")).alias("until"), "n_windows")


def latency_percentiles(points: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Hourly p50, p95 and p99 per latency series (rank error well under 1%)."""
    lat = distinct_points(points).where(F.col("metric_name").isin(LATENCY_METRICS))
    q = F.percentile_approx("value", [0.5, 0.95, 0.99], accuracy)
    return lat.groupBy(F.date_trunc("hour", "ts").alias("hour"), "namespace", "metric_name", F.col("dims").alias("dimensions")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "hour", "namespace", "metric_name", "dimensions", "n",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"))


def error_rate_windows(points: DataFrame, namespace: str = "Detector/Api") -> DataFrame:
    """API requests, 5XX and 4XX errors, and their rates per five-minute window."""
    api = distinct_points(points).where(F.col("namespace") == namespace)

    def total(name: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("metric_name") == name, F.col("value"))), F.lit(0.0))

    sums = api.groupBy(window_start(F.col("ts")).alias("window_start")).agg(
        total("Count").alias("requests"), total("5XXError").alias("errors_5xx"), total("4XXError").alias("errors_4xx"))
    return sums.withColumns({
        "rate_5xx": F.when(F.col("requests") != 0, F.col("errors_5xx") / F.col("requests")),
        "rate_4xx": F.when(F.col("requests") != 0, F.col("errors_4xx") / F.col("requests")),
    })


def late_points_report(points: DataFrame, late_seconds: int = 600) -> DataFrame:
    """Arrival delay per namespace and day, to size a streaming lateness allowance."""
    delay = (F.unix_micros("received_at") - F.unix_micros("ts")) / 1e6
    pts = distinct_points(points).withColumn("delay", delay)
    return pts.groupBy("namespace", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("delay") > late_seconds).alias("n_late"),
        F.max("delay").alias("max_delay_s"))


def endpoint_error_budget(points: DataFrame, budget: float = 0.01, namespace: str = "Detector/Endpoint") -> DataFrame:
    """Per endpoint and UTC day: invocations, 5XX errors and the month-to-date error budget used.

    ``budget`` is the allowed share of failed invocations; ``budget_used`` is
    month-to-date errors over ``budget`` x month-to-date invocations (1.0 means
    the month's allowance is spent).  The running window spans one endpoint's
    days of one month, at most 31 rows.
    """
    endpoint = distinct_points(points).where(
        (F.col("namespace") == namespace) & F.col("metric_name").isin("Invocations", "Invocation5XXErrors"))
    daily = endpoint.groupBy(F.try_element_at("dimensions", F.lit("EndpointName")).alias("endpoint_name"),
                             F.to_date("ts").alias("day")).agg(
        F.coalesce(F.sum(F.when(F.col("metric_name") == "Invocations", F.col("value"))), F.lit(0.0)).alias("invocations"),
        F.coalesce(F.sum(F.when(F.col("metric_name") == "Invocation5XXErrors", F.col("value"))), F.lit(0.0)).alias("errors"))
    month = Window.partitionBy("endpoint_name", F.trunc("day", "month")).orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    with_mtd = daily.withColumns({
        "error_rate": F.when(F.col("invocations") > 0, F.col("errors") / F.col("invocations")),
        "mtd_invocations": F.sum("invocations").over(month),
        "mtd_errors": F.sum("errors").over(month),
    })
    allowance = F.col("mtd_invocations") * F.lit(budget)
    return with_mtd.withColumn("budget_used", F.when(allowance > 0, F.col("mtd_errors") / allowance))
