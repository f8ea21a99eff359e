"""Answer prediction requests while the model's responses arrive as a stream too.

Accepted requests and usable responses are joined on request id, with state that never
expires on either side.  So a response is answered (status 200) however late it comes,
and it may also come before its request.

A request gets a timeout row (status 500) when its deadline has passed.  One that is
older than that when it is read gets the row at once, which needs no state.  Only requests that
are still within their time are kept with a timer, until it fires or the response is there.

Several responses can answer one request, and each gives a row.  The one recorded first
counts, of equally early ones the greatest text.  ``final_answers`` reads that one,
and leaves out timeouts of requests whose answer turned out to be in time.  So its
rows don't depend on which stream runs ahead, nor on restarts.

Requests are validated against the images stored when the stream starts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from detframe.operators import detections as det
from detframe.operators import requests as req
from detframe.streaming.common import file_stream, run_until_idle
from detframe.streaming.request_scoring import REQUEST_SCHEMA

RESPONSE_SCHEMA = "request_id string, responded_at timestamp, response string"
# Times are in microseconds; -1 stands for a time not known yet.
STATE_SCHEMA = "received long, threshold double, timed_out boolean, responded long, response string, revision int"
EVENT_SCHEMA = "request_id string, status int, answered long, threshold double, response string, revision int"
TIMEOUT_SECONDS = 60


def answer_or_wait(timeout_seconds: float = TIMEOUT_SECONDS):
    """The state step of one request: emits its timeout, its answer and later better answers."""
    allowed = int(timeout_seconds * 1_000_000)

    def step(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        received, threshold, timed_out, responded, response, revision = (
            state.get if state.exists else (-1, 0.0, False, -1, "", 0))
        best = (responded, response)
        for frame in frames:
            for at, limit, answered, text in zip(frame["received"], frame["threshold"], frame["responded"], frame["response"]):
                if at >= 0:
                    received, threshold = int(at), float(limit)
                elif responded < 0 or answered < responded or answered == responded and text > response:
                    responded, response = int(answered), text
        out = []
        if received >= 0:
            deadline = received + allowed
            answered = max(received, responded)
            overdue = answered > deadline if responded >= 0 else state.getCurrentProcessingTimeMs() * 1000 >= deadline
            if overdue and not timed_out:
                out.append((key[0], 500, deadline, threshold, None, 0))
                timed_out = True
            if responded >= 0 and (not revision or best != (responded, response)):
                revision += 1
                out.append((key[0], 200, answered, threshold, response, revision))
        state.update((received, threshold, timed_out, responded, response, revision))
        if received >= 0 and responded < 0 and not timed_out:
            state.setTimeoutDuration(max(1, deadline // 1000 - state.getCurrentProcessingTimeMs()))
        yield pd.DataFrame(out, columns=["request_id", "status", "answered", "threshold", "response", "revision"])

    return step


def timeouts(accepted: DataFrame, usable: DataFrame, timeout_seconds: float = TIMEOUT_SECONDS) -> DataFrame:
    """(request_id, answered, threshold) of requests whose deadline, in ``answered``, has passed.

    Some may have an answer in time that was read later, or long after it was recorded.
    """
    allowed = int(timeout_seconds * 1_000_000)
    # One moment for the whole batch, so that every request is on one side only.
    now = F.unix_micros(F.current_timestamp())
    overdue = F.col("received") + allowed <= now
    at_once = accepted.where(overdue).select("request_id", (F.col("received") + allowed).alias("answered"), "threshold")
    waiting = accepted.where(~overdue).select(
        "request_id", "received", "threshold", F.lit(-1).cast("long").alias("responded"), F.lit("").alias("response"))
    # The step only needs to know that a response is there.
    recent = usable.where(F.col("responded") + allowed > now).select(
        "request_id", F.lit(-1).cast("long").alias("received"), F.lit(0.0).alias("threshold"), "responded", F.lit("").alias("response"))
    timed = waiting.unionByName(recent).groupBy("request_id").applyInPandasWithState(
        answer_or_wait(timeout_seconds), EVENT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.ProcessingTimeTimeout)
    return at_once.unionByName(timed.where(F.col("status") == 500).select("request_id", "answered", "threshold"))


def answers(requests: DataFrame, objects: DataFrame, responses: DataFrame,
            timeout_seconds: float = TIMEOUT_SECONDS) -> DataFrame:
    """Timeouts and answers, as they become known, of streams of requests and responses."""
    decoded = req.decode_requests(requests, keep=("received_at",))
    accepted = req.validate_requests(decoded, objects).where(F.col("status") == 200).select(
        "request_id", F.unix_micros("received_at").alias("received"), "threshold")
    usable = responses.where(~det.has_error_key(F.col("response"))).select(
        "request_id", F.unix_micros("responded_at").alias("responded"), "response")
    answered = accepted.dropDuplicates(["request_id"]).join(
        usable.withColumnRenamed("request_id", "_id"), F.col("request_id").eqNullSafe(F.col("_id"))).select(
        "request_id", F.lit(200).alias("status"), F.greatest("received", "responded").alias("answered"), "threshold",
        "responded", "response")
    late = timeouts(accepted, usable, timeout_seconds).select(
        "request_id", F.lit(500).alias("status"), "answered", "threshold",
        F.lit(None).cast("long").alias("responded"), F.lit(None).cast("string").alias("response"))
    counted = det.filter_confidence(det.normalize_detections(answered.unionByName(late)))
    return counted.select("request_id", "status", F.timestamp_micros("answered").alias("answered_at"),
                          F.when(F.col("status") == 200, F.col("n_kept")).cast("int").alias("count"), "responded", "response")


def start(spark: SparkSession, request_landing: str, objects: DataFrame, response_landing: str, out_dir: str,
          checkpoint: str, timeout_seconds: float = TIMEOUT_SECONDS, files_per_trigger: int = 4, available_now: bool = True):
    rows = answers(file_stream(spark, request_landing, REQUEST_SCHEMA, files_per_trigger), objects,
                   file_stream(spark, response_landing, RESPONSE_SCHEMA, files_per_trigger), timeout_seconds)
    writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if not available_now:
        return writer.trigger(processingTime="10 seconds").start(out_dir)
    # Timers ask for batches without new data, which would keep a run over what is there from ending.
    setting = "spark.sql.streaming.noDataMicroBatches.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        return writer.trigger(availableNow=True).start(out_dir)
    finally:
        spark.conf.set(setting, before)


def final_answers(spark: SparkSession, out_dir: str) -> DataFrame:
    """The answers so far: per request a timeout, an answer, or a timeout and a late answer."""
    counts = F.struct(-F.col("responded"), "response")
    written = spark.read.parquet(out_dir).groupBy("request_id", "status").agg(
        F.max_by(F.struct("answered_at", "count"), counts).alias("last"))
    both = written.groupBy("request_id").agg(
        F.max(F.when(F.col("status") == 500, F.col("last"))).alias("timeout"),
        F.max(F.when(F.col("status") == 200, F.col("last"))).alias("answer"))
    in_time = F.col("answer.answered_at") <= F.col("timeout.answered_at")
    rows = F.array(F.struct(F.lit(500).alias("status"), F.when(~F.coalesce(in_time, F.lit(False)), F.col("timeout")).alias("a")),
                   F.struct(F.lit(200).alias("status"), F.col("answer").alias("a")))
    return both.select("request_id", F.explode(rows).alias("row")).where(F.col("row.a").isNotNull()).select(
        "request_id", "row.status", "row.a.answered_at", "row.a.count")


def answer_available(spark: SparkSession, request_landing: str, objects: DataFrame, response_landing: str, out_dir: str,
                     checkpoint: str, timeout_seconds: float = TIMEOUT_SECONDS) -> DataFrame:
    """Process what has landed on both sides and return the answers so far."""
    run_until_idle(start(spark, request_landing, objects, response_landing, out_dir, checkpoint, timeout_seconds))
    return final_answers(spark, out_dir)
