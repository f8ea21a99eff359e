"""Reference SQL (DuckDB dialect) for the retraining jobs.

The counter fold is a recursive query over accepted arrivals in event-id
order, one chain per bucket.
"""

from detframe.plans.curation_sql import CURATED_ANNOTATIONS

ADMITTED = r"""
arrivals AS (SELECT DISTINCT ON (event_id) * FROM label_arrivals),
decoded AS (SELECT *, url_decode(replace(object_key, '+', ' ')) AS label_key FROM arrivals),
keyed AS (
  SELECT *, CASE WHEN starts_with(label_key, 'labels/') AND ends_with(label_key, '.txt')
                 THEN 'images/' || replace(regexp_extract(label_key, '([^/]*)$', 1), '.txt', '') || '.png' END AS image_key
  FROM decoded),
admitted AS (
  SELECT k.event_id, k.event_time, k.bucket, k.label_key, k.image_key, o.key IS NOT NULL AS accepted
  FROM keyed k LEFT JOIN (SELECT DISTINCT bucket, key FROM image_objects) o ON o.bucket = k.bucket AND o.key = k.image_key)"""

ADMIT_LABELS = "WITH " + ADMITTED + "\nSELECT event_id, event_time, label_key, image_key, accepted FROM admitted"

_SIGNALS = "WITH RECURSIVE " + ADMITTED + """,
ordered AS (
  SELECT bucket, event_id, event_time, row_number() OVER (PARTITION BY bucket ORDER BY event_id) AS rn
  FROM admitted WHERE accepted),
fold AS (
  SELECT bucket, CAST(0 AS BIGINT) AS rn, CAST(NULL AS BIGINT) AS event_id, CAST(0 AS BIGINT) AS cnt,
         TIMESTAMPTZ '1970-01-01 00:00:00+00' AS last_fire, false AS fired, CAST(NULL AS TIMESTAMPTZ) AS event_time
  FROM (SELECT DISTINCT bucket FROM ordered)
  UNION ALL
  SELECT o.bucket, o.rn, o.event_id,
         CASE WHEN f.cnt + 1 >= 500 AND o.event_time - f.last_fire >= INTERVAL 3 DAY THEN 0 ELSE f.cnt + 1 END,
         CASE WHEN f.cnt + 1 >= 500 AND o.event_time - f.last_fire >= INTERVAL 3 DAY THEN o.event_time ELSE f.last_fire END,
         f.cnt + 1 >= 500 AND o.event_time - f.last_fire >= INTERVAL 3 DAY,
         o.event_time
  FROM fold f JOIN ordered o ON o.bucket = f.bucket AND o.rn = f.rn + 1),
signals AS (
  SELECT f.bucket, f.event_id, f.event_time AS fired_at, f.rn FROM fold f WHERE f.fired),
numbered AS (
  SELECT bucket, event_id, fired_at, rn - coalesce(lag(rn) OVER (PARTITION BY bucket ORDER BY rn), 0) AS new_images,
         coalesce(lag(event_id) OVER (PARTITION BY bucket ORDER BY rn), -1) AS previous
  FROM signals)"""

RETRAIN_SIGNALS = _SIGNALS + "\nSELECT bucket, event_id, fired_at, new_images FROM numbered"

# Every signal joined with all annotations present at its moment.
RETRAIN_SNAPSHOTS = _SIGNALS + "," + CURATED_ANNOTATIONS + """,
first_arrivals AS (
  SELECT bucket, image_key, min(event_id) AS arrived FROM admitted WHERE accepted GROUP BY ALL)
SELECT s.bucket, s.event_id, c.class_name, s.fired_at, count(DISTINCT c.image_id) AS n_images, count(*) AS n_annotations,
       count(DISTINCT CASE WHEN s.previous = -1 OR a.arrived > s.previous THEN c.image_id END) AS new_images
FROM numbered s CROSS JOIN curated c
LEFT JOIN first_arrivals a ON a.bucket = s.bucket AND a.image_key = 'images/' || c.image_id || '.png'
WHERE a.arrived IS NULL OR a.arrived <= s.event_id
GROUP BY s.bucket, s.event_id, s.fired_at, c.class_name"""
