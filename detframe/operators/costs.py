"""Daily cost of training runs, model endpoints and the label ETL against a monthly budget."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from detframe.operators.runs import named_run

DAY_SECONDS = 86_400
# Prices in USD per hour, and the longest time a training run may take.
TRAINING_PRICE = 0.736
ENDPOINT_PRICE = 0.736
ETL_PRICE = 0.88
LONGEST_RUN_SECONDS = 28_800
MONTHLY_BUDGET = 118.0


def _seconds(time: Column) -> Column:
    return F.unix_micros(time) / 1e6


def seconds_per_day(spans: DataFrame) -> DataFrame:
    """(day, seconds) of spans from ``start`` to ``end`` (epoch seconds), cut at midnight UTC."""
    days = F.sequence(F.floor(F.col("start") / DAY_SECONDS), F.floor(F.col("end") / DAY_SECONDS))
    cut = spans.where("end > start").select("start", "end", F.explode(days).alias("number"))
    midnight = F.col("number") * DAY_SECONDS
    inside = F.least("end", midnight + DAY_SECONDS) - F.greatest("start", midnight)
    return cut.select(F.date_from_unix_date(F.col("number").cast("int")).alias("day"), inside.alias("seconds"))


def training_spans(registry: DataFrame, notices: DataFrame, longest: int = LONGEST_RUN_SECONDS) -> DataFrame:
    """(start, end) of every run: up to its first later notice, and never longer than ``longest`` seconds."""
    told = notices.select(named_run(F.try_parse_json("payload")).alias("run_name"), "received_at").where("run_name is not null")
    ended = registry.select("run_name", "created_at").join(told, "run_name").where("received_at > created_at").groupBy(
        "run_name").agg(F.min("received_at").alias("ended_at"))
    start = _seconds(F.col("created_at"))
    return registry.join(ended, "run_name", "left").select(
        start.alias("start"), F.least(start + longest, _seconds(F.col("ended_at"))).alias("end"))


def endpoint_spans(points: DataFrame) -> DataFrame:
    """(start, end) of every endpoint, from its first to its last metric point, idle times included."""
    named = points.where("namespace = 'Detector/Endpoint'").select(
        F.try_element_at("dimensions", F.lit("EndpointName")).alias("endpoint"), "ts").where("endpoint is not null")
    return named.groupBy("endpoint").agg(_seconds(F.min("ts")).alias("start"), _seconds(F.max("ts")).alias("end"))


def etl_seconds(points: DataFrame, job: str = "label-etl") -> DataFrame:
    """(day, seconds) of the job's run times; ``points`` has repeated points once."""
    usable = (F.col("value") > 0) & (F.col("value") < float("inf"))
    runs = points.where((F.col("metric_name") == "ExecutionTime") & (F.try_element_at("dimensions", F.lit("JobName")) == job) & usable)
    return runs.select(F.date_from_unix_date(F.floor(_seconds(F.col("ts")) / DAY_SECONDS).cast("int")).alias("day"), F.col("value").alias("seconds"))


def budget_forecast(training: DataFrame, endpoints: DataFrame, etl: DataFrame, budget: float = MONTHLY_BUDGET,
                    training_price: float = TRAINING_PRICE, endpoint_price: float = ENDPOINT_PRICE,
                    etl_price: float = ETL_PRICE) -> DataFrame:
    """Per day with a cost: what each kind cost, the month so far and its forecast, and the budget alerts.

    The three inputs hold the (day, seconds) each kind has to pay for.
    """
    kinds = {"training_usd": (training, training_price), "endpoint_usd": (endpoints, endpoint_price), "etl_usd": (etl, etl_price)}
    costs = None
    for name, (seconds, price) in kinds.items():
        part = seconds.groupBy("day").agg((F.sum("seconds") / 3600 * price).alias(name))
        costs = part if costs is None else costs.join(part, "day", "full")
    total = F.col("training_usd") + F.col("endpoint_usd") + F.col("etl_usd")
    month = Window.partitionBy(F.trunc("day", "month")).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = costs.fillna(0.0).where(total > 0).withColumn("month_usd", F.sum(total).over(month))
    forecast = F.col("month_usd") / F.dayofmonth("day") * F.dayofmonth(F.last_day("day"))
    return summed.withColumn("forecast_usd", forecast).withColumns({
        "alert_50": F.col("month_usd") >= 0.5 * budget, "alert_80": F.col("month_usd") >= 0.8 * budget,
        "alert_forecast": F.col("forecast_usd") >= budget})
