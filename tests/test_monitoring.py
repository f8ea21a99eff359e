import datetime as dt
import math

import pytest

from detframe.operators import monitoring as mon
from detframe.plans import monitoring, monitoring_sql
from tests.oracle import assert_matches, duck

CASES = [
    ("metric_rollup", monitoring.metric_rollup, monitoring_sql.METRIC_ROLLUP),
    ("metric_alarms", monitoring.metric_alarms, monitoring_sql.METRIC_ALARMS),
    ("sustained_activity", monitoring.sustained_activity, monitoring_sql.SUSTAINED_ACTIVITY),
    ("error_rate_windows", monitoring.error_rate_windows, monitoring_sql.ERROR_RATE_WINDOWS),
    ("late_points_report", monitoring.late_points_report, monitoring_sql.LATE_POINTS_REPORT),
    ("endpoint_error_budget", monitoring.endpoint_error_budget, monitoring_sql.ENDPOINT_ERROR_BUDGET),
    ("budget_forecast", monitoring.budget_forecast, monitoring_sql.BUDGET_FORECAST),
]


@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name, job, query):
    root = request.getfixturevalue(folder)
    assert_matches(job(spark, root), duck(root), query, rel=1e-9)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_latency_percentiles_rank_error(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = {(r.hour.replace(tzinfo=None), r.namespace, r.metric_name, r.dimensions): r
           for r in monitoring.latency_percentiles(spark, root).collect()}
    exact = duck(root).execute(monitoring_sql.LATENCY_COUNTS).fetchall()
    assert len(got) == len(exact)
    for hour, ns, metric, dims, n, values in exact:
        row = got[(hour.replace(tzinfo=None) if hasattr(hour, "tzinfo") else hour, ns, metric, dims)]
        assert row.n == n
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert values[lo - 1] <= row[col] <= values[hi - 1]


def test_alarm_clears_on_silence(spark):
    t0 = dt.datetime(2026, 3, 1, 10, 0, 30, tzinfo=dt.timezone.utc)
    dims = {"EndpointName": "ep"}
    rows = [(t0, t0, "Detector/Endpoint", "Invocation5XXErrors", dims, 1.0, "Count"),
            (t0 + dt.timedelta(minutes=5), t0, "Detector/Endpoint", "Invocation5XXErrors", dims, 2.0, "Count"),
            (t0 + dt.timedelta(minutes=30), t0, "Detector/Endpoint", "Invocation5XXErrors", dims, 0.0, "Count"),
            (t0 + dt.timedelta(minutes=40), t0, "Detector/Endpoint", "Invocation5XXErrors", dims, 1.0, "Count")]
    points = spark.createDataFrame(rows, "ts timestamp, received_at timestamp, namespace string, metric_name string, "
                                   "dimensions map<string,string>, value double, unit string")
    got = sorted((r.window_start.strftime("%H:%M"), r.state) for r in mon.metric_alarms(points).collect())
    assert got == [("10:00", "ALARM"), ("10:10", "OK"), ("10:40", "ALARM"), ("10:45", "OK")]


def test_stream_keeps_alarm_state_between_batches(spark, tmp_path):
    """Made-up errors: a point that comes a batch late joins two alarms while they are still open."""
    from datetime import datetime, timedelta

    from detframe.operators import monitoring as mon
    from detframe.streaming import metric_monitoring as stream

    start = datetime(2024, 5, 1)
    batches = [
        [(0, "a", 1.0), (1, "a", 2.0), (1, "b", 0.0)],
        [(3, "a", 1.0), (3, "b", 0.5)],
        [(2, "a", 1.0), (3, "b", 0.5)],
        [(9, "a", 0.0), (9, "b", 3.0)],
        [(20, "a", 1.0)],
        [(40, "b", 0.0)],
        [(41, "b", 0.0)],
    ]
    for n, batch in enumerate(batches):
        rows = [
            (start + timedelta(minutes=5 * at, seconds=n), start + timedelta(hours=n), "Endpoint", "Invocation5XXErrors", {"EndpointName": name}, value, "Count")
            for at, name, value in batch
        ]
        spark.createDataFrame(rows, stream.POINT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
        stream.start(spark, f"{tmp_path}/landing", f"{tmp_path}/out", f"{tmp_path}/checkpoint", files_per_trigger=1).awaitTermination()
        seen = mon.metric_alarms(spark.read.schema(stream.POINT_SCHEMA).parquet(f"{tmp_path}/landing"))
        found = stream.current_alarms(spark, f"{tmp_path}/out")
        assert sorted(map(tuple, found.collect())) == sorted(map(tuple, seen.select(found.columns).collect()))
    clocks = spark.read.schema(stream.CLOCK_SCHEMA).json(f"{tmp_path}/out/alarm_clock").orderBy("batch_id").collect()
    state = spark.read.parquet(f"{tmp_path}/out/alarm_state/batch_id={clocks[-1].batch_id}")
    assert {(r["window_start"] - start) / timedelta(minutes=5) for r in state.collect()} <= {37, 38, 39, 40, 41}
