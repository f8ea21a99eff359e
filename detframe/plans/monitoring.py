"""Monitoring jobs over the raw metric points of a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from detframe.operators import costs
from detframe.operators import monitoring as mon
from detframe.sources import tables


def _points(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, "metric_points")


def metric_rollup(spark: SparkSession, root: str) -> DataFrame:
    return mon.metric_rollup(_points(spark, root))


def metric_alarms(spark: SparkSession, root: str) -> DataFrame:
    return mon.metric_alarms(_points(spark, root))


def sustained_activity(spark: SparkSession, root: str) -> DataFrame:
    return mon.sustained_activity(_points(spark, root))


def latency_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return mon.latency_percentiles(_points(spark, root))


def error_rate_windows(spark: SparkSession, root: str) -> DataFrame:
    return mon.error_rate_windows(_points(spark, root))


def late_points_report(spark: SparkSession, root: str) -> DataFrame:
    return mon.late_points_report(_points(spark, root))


def endpoint_error_budget(spark: SparkSession, root: str, budget: float = 0.01) -> DataFrame:
    return mon.endpoint_error_budget(_points(spark, root), budget)


def budget_forecast(spark: SparkSession, root: str, budget: float = costs.MONTHLY_BUDGET) -> DataFrame:
    """What training, endpoints and the label ETL cost per day, against the monthly budget."""
    points = _points(spark, root)
    training = costs.training_spans(tables.read_table(spark, root, "run_registry"), tables.read_table(spark, root, "run_notices"))
    etl = costs.etl_seconds(mon.distinct_points(points.where("metric_name = 'ExecutionTime'")))
    return costs.budget_forecast(
        costs.seconds_per_day(training), costs.seconds_per_day(costs.endpoint_spans(points)), etl, budget)
