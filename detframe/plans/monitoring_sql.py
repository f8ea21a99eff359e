"""Reference SQL (DuckDB dialect) for the monitoring jobs."""

POINTS = """
points AS (
  SELECT DISTINCT ts, received_at, namespace, metric_name, value, unit, dimensions,
         CASE WHEN dimensions IS NULL THEN NULL ELSE array_to_string(list_transform(list_sort(map_entries(dimensions)),
              lambda e: e.key || '=' || coalesce(e.value, '')), ',') END AS dims,
         make_timestamp(CAST(floor(epoch_us(ts) / 300000000) AS BIGINT) * 300000000) AS window_start
  FROM (SELECT DISTINCT ON (ts, received_at, namespace, metric_name, value, unit,
               CASE WHEN dimensions IS NULL THEN NULL ELSE array_to_string(list_transform(list_sort(map_entries(dimensions)),
                    lambda e: e.key || '=' || coalesce(e.value, '')), ',') END) *
        FROM metric_points))"""

METRIC_ROLLUP = "WITH " + POINTS + """
SELECT window_start, namespace, metric_name, dims AS dimensions,
       CASE WHEN metric_name IN ('ExecutionTime', 'ModelLatency', 'Invocation5XXErrors') THEN 'Average'
            WHEN metric_name IN ('ProcessedImages', 'ProcessedAnnotations', 'FailedImages', 'AvgFileSize') THEN 'Maximum'
            ELSE 'Sum' END AS statistic,
       CASE WHEN metric_name IN ('ExecutionTime', 'ModelLatency', 'Invocation5XXErrors') THEN avg(value)
            WHEN metric_name IN ('ProcessedImages', 'ProcessedAnnotations', 'FailedImages', 'AvgFileSize') THEN max(value)
            ELSE sum(value) END AS value,
       count(*) AS n_points
FROM points GROUP BY window_start, namespace, metric_name, dims"""

METRIC_ALARMS = "WITH " + POINTS + """,
sums AS (
  SELECT dimensions['EndpointName'] AS endpoint_name, window_start, sum(value) AS errors
  FROM points WHERE metric_name = 'Invocation5XXErrors' GROUP BY ALL),
breach AS (
  SELECT endpoint_name, window_start,
         epoch(window_start) // 300 - row_number() OVER (PARTITION BY endpoint_name ORDER BY window_start) AS grp
  FROM sums WHERE errors >= 1),
runs AS (SELECT endpoint_name, min(window_start) AS since, max(window_start) AS last FROM breach GROUP BY endpoint_name, grp)
SELECT endpoint_name, since AS window_start, 'ALARM' AS state FROM runs
UNION ALL
SELECT endpoint_name, last + INTERVAL 300 SECOND, 'OK' FROM runs"""

SUSTAINED_ACTIVITY = "WITH " + POINTS + """,
active AS (
  SELECT DISTINCT dimensions['EndpointName'] AS endpoint_name, window_start FROM points
  WHERE namespace = 'Detector/Endpoint' AND metric_name = 'Invocations' AND value >= 0),
grouped AS (
  SELECT *, epoch(window_start) // 300 - row_number() OVER (PARTITION BY endpoint_name ORDER BY window_start) AS grp FROM active),
runs AS (SELECT endpoint_name, min(window_start) AS since, max(window_start) AS last, count(*) AS n_windows
         FROM grouped GROUP BY endpoint_name, grp)
SELECT endpoint_name, since, last + INTERVAL 300 SECOND AS until, n_windows FROM runs WHERE n_windows >= 72"""

ERROR_RATE_WINDOWS = "WITH " + POINTS + """,
sums AS (
  SELECT window_start,
         coalesce(sum(value) FILTER (WHERE metric_name = 'Count'), 0.0) AS requests,
         coalesce(sum(value) FILTER (WHERE metric_name = '5XXError'), 0.0) AS errors_5xx,
         coalesce(sum(value) FILTER (WHERE metric_name = '4XXError'), 0.0) AS errors_4xx
  FROM points WHERE namespace = 'Detector/Api' GROUP BY window_start)
SELECT *, CASE WHEN requests <> 0 THEN errors_5xx / requests END AS rate_5xx,
       CASE WHEN requests <> 0 THEN errors_4xx / requests END AS rate_4xx
FROM sums"""

LATE_POINTS_REPORT = "WITH " + POINTS + """
SELECT namespace, CAST(ts AS DATE) AS day, count(*) AS n,
       count(*) FILTER (WHERE (epoch_us(received_at) - epoch_us(ts)) / 1e6 > 600) AS n_late,
       max((epoch_us(received_at) - epoch_us(ts)) / 1e6) AS max_delay_s
FROM points GROUP BY ALL"""

LATENCY_COUNTS = "WITH " + POINTS + """
SELECT date_trunc('hour', ts) AS hour, namespace, metric_name, dims AS dimensions, count(*) AS n,
       list_sort(list(value)) AS sorted_values
FROM points WHERE metric_name IN ('Latency', 'ModelLatency', 'Duration') GROUP BY ALL"""

ENDPOINT_ERROR_BUDGET = "WITH " + POINTS + """,
daily AS (
  SELECT dimensions['EndpointName'] AS endpoint_name, CAST(ts AS DATE) AS day,
         coalesce(sum(value) FILTER (WHERE metric_name = 'Invocations'), 0.0) AS invocations,
         coalesce(sum(value) FILTER (WHERE metric_name = 'Invocation5XXErrors'), 0.0) AS errors
  FROM points WHERE namespace = 'Detector/Endpoint' AND metric_name IN ('Invocations', 'Invocation5XXErrors')
  GROUP BY ALL),
mtd AS (
  SELECT *, CASE WHEN invocations > 0 THEN errors / invocations END AS error_rate,
         sum(invocations) OVER w AS mtd_invocations, sum(errors) OVER w AS mtd_errors
  FROM daily WINDOW w AS (PARTITION BY endpoint_name, date_trunc('month', day) ORDER BY day
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT *, CASE WHEN mtd_invocations * 0.01 > 0 THEN mtd_errors / (mtd_invocations * 0.01) END AS budget_used FROM mtd"""

BUDGET_FORECAST = "WITH " + POINTS + """,
notices AS (
  SELECT received_at, coalesce(nullif(j->>'$.training_job_name', ''), nullif(j->>'$.TrainingJobName', ''),
                               nullif(j->>'$.training_job.TrainingJobName', ''), nullif(j->>'$.detail.TrainingJobName', '')) AS run_name
  FROM (SELECT received_at, CASE WHEN json_valid(payload) THEN CAST(payload AS JSON) END AS j FROM run_notices)),
spans AS (
  SELECT 'training' AS kind, epoch(r.created_at) AS t0,
         least(epoch(r.created_at) + 28800, epoch(min(n.received_at))) AS t1
  FROM run_registry r LEFT JOIN notices n ON n.run_name = r.run_name AND n.received_at > r.created_at
  GROUP BY r.run_name, r.created_at
  UNION ALL
  SELECT 'endpoint', epoch(min(ts)), epoch(max(ts)) FROM points
  WHERE namespace = 'Detector/Endpoint' AND dimensions['EndpointName'] IS NOT NULL GROUP BY dimensions['EndpointName']),
days AS (SELECT *, unnest(range(CAST(floor(t0 / 86400) AS BIGINT), CAST(floor(t1 / 86400) AS BIGINT) + 1)) AS d FROM spans),
costs AS (
  SELECT kind, d, (least(t1, (d + 1) * 86400) - greatest(t0, d * 86400)) / 3600 * 0.736 AS usd FROM days
  UNION ALL
  SELECT 'etl', CAST(floor(epoch(ts) / 86400) AS BIGINT), value / 3600 * 0.88 FROM points
  WHERE metric_name = 'ExecutionTime' AND dimensions['JobName'] = 'label-etl' AND value > 0 AND isfinite(value)),
daily AS (
  SELECT DATE '1970-01-01' + CAST(d AS INTEGER) AS day, coalesce(sum(usd) FILTER (WHERE kind = 'training'), 0) AS training_usd,
         coalesce(sum(usd) FILTER (WHERE kind = 'endpoint'), 0) AS endpoint_usd,
         coalesce(sum(usd) FILTER (WHERE kind = 'etl'), 0) AS etl_usd
  FROM costs GROUP BY d HAVING sum(usd) > 0),
months AS (
  SELECT *, sum(training_usd + endpoint_usd + etl_usd) OVER (PARTITION BY date_trunc('month', day) ORDER BY day) AS month_usd FROM daily),
forecasts AS (SELECT *, month_usd / day(day) * day(last_day(day)) AS forecast_usd FROM months)
SELECT *, month_usd >= 59 AS alert_50, month_usd >= 94.4 AS alert_80, forecast_usd >= 118 AS alert_forecast FROM forecasts"""
