"""Reference SQL (DuckDB dialect) for the evaluation jobs.

The SQL pairs every detection with every truth box of its image and class;
the Spark jobs reach the same pairs through a grid overlap join.
"""

from detframe.plans.curation_sql import CURATED_ANNOTATIONS
from detframe.plans.serving_sql import SCORED

_FIVE = "('Car', 'Pedestrian', 'Cyclist', 'Van', 'Truck')"


def _finite(c: str) -> str:
    return f"({c} IS NOT NULL AND NOT isnan({c}) AND abs({c}) < 1e15)"


MATCHED = SCORED + "," + CURATED_ANNOTATIONS + r""",
items AS (
  SELECT request_id, regexp_extract(s3_key, '^incoming/([^/]+)\.png$', 1) AS image_id, response FROM answered
  WHERE final_status = 200 AND source = 's3-reference' AND regexp_matches(s3_key, '^incoming/([^/]+)\.png$')),
idets AS (
  SELECT i.request_id, i.image_id, unnest(n.detections) AS d, generate_subscripts(n.detections, 1) - 1 AS pos
  FROM items i JOIN normalized n ON n.request_id = i.request_id AND n.response = i.response),
dets AS (
  SELECT request_id, image_id, CAST(pos AS INTEGER) AS pos, d.class_name AS class_name, d.confidence AS confidence,
         d.bbox[1] AS x1, d.bbox[2] AS y1, d.bbox[3] AS x2, d.bbox[4] AS y2
  FROM idets
  WHERE len(d.bbox) = 4 AND """ + " AND ".join(_finite(f"d.bbox[{i}]") for i in range(1, 5)) + f""" AND d.class_name IN {_FIVE}),
truth AS (
  SELECT image_id, class_name, CAST(x1 AS DOUBLE) AS t_x1, CAST(y1 AS DOUBLE) AS t_y1,
         CAST(x2 AS DOUBLE) AS t_x2, CAST(y2 AS DOUBLE) AS t_y2, min(occluded) AS occluded
  FROM curated WHERE x1 IS NOT NULL AND y1 IS NOT NULL AND x2 IS NOT NULL AND y2 IS NOT NULL
  GROUP BY image_id, class_name, t_x1, t_y1, t_x2, t_y2),
item_truth AS (SELECT i.request_id, t.* FROM items i JOIN truth t USING (image_id)),
truth_counts AS (SELECT class_name, count(*) AS n_truth FROM item_truth GROUP BY class_name),
pairs AS (
  SELECT d.request_id, d.pos, t.t_x1, t.t_y1, t.t_x2, t.t_y2,
         CASE WHEN d.x2 > d.x1 AND d.y2 > d.y1 AND t.t_x2 > t.t_x1 AND t.t_y2 > t.t_y1 THEN
           (greatest(0.0, least(d.x2, t.t_x2) - greatest(d.x1, t.t_x1)) * greatest(0.0, least(d.y2, t.t_y2) - greatest(d.y1, t.t_y1)))
           / ((d.x2 - d.x1) * (d.y2 - d.y1) + (t.t_x2 - t.t_x1) * (t.t_y2 - t.t_y1)
              - greatest(0.0, least(d.x2, t.t_x2) - greatest(d.x1, t.t_x1)) * greatest(0.0, least(d.y2, t.t_y2) - greatest(d.y1, t.t_y1)))
         ELSE 0.0 END AS iou
  FROM dets d JOIN truth t ON t.image_id = d.image_id AND t.class_name = d.class_name),
best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id, pos ORDER BY iou DESC, t_x1, t_y1, t_x2, t_y2) AS rn
                 FROM pairs WHERE iou > 0) WHERE rn = 1),
claims AS (
  SELECT d.*, coalesce(b.iou, 0.0) AS iou, b.t_x1, b.t_y1, b.t_x2, b.t_y2
  FROM dets d LEFT JOIN best b ON b.request_id = d.request_id AND b.pos = d.pos),
prev AS (
  SELECT *, CASE WHEN t_x1 IS NULL THEN -1.0 ELSE coalesce(max(iou) OVER (
              PARTITION BY request_id, class_name, t_x1, t_y1, t_x2, t_y2 ORDER BY confidence DESC, pos
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), -1.0) END AS prev_iou
  FROM claims),
matched AS (SELECT *, t_x1 IS NOT NULL AND iou >= 0.5 AND prev_iou < 0.5 AS is_tp50 FROM prev)"""

MATCH_DETECTIONS = "WITH " + MATCHED + """
SELECT request_id, pos, class_name, confidence, iou, is_tp50 FROM matched"""

PRECISION_RECALL_CURVE = "WITH " + MATCHED + """,
points AS (SELECT class_name, confidence, count(*) AS n, count(*) FILTER (WHERE is_tp50) AS tp FROM matched GROUP BY ALL),
cum AS (SELECT class_name, confidence,
               sum(tp) OVER (PARTITION BY class_name ORDER BY confidence DESC) AS tp,
               sum(n) OVER (PARTITION BY class_name ORDER BY confidence DESC) AS n FROM points)
SELECT c.class_name, c.confidence, CAST(c.tp AS BIGINT) AS tp, CAST(c.n - c.tp AS BIGINT) AS fp, c.tp / c.n AS precision,
       CASE WHEN coalesce(t.n_truth, 0) > 0 THEN c.tp / t.n_truth END AS recall
FROM cum c LEFT JOIN truth_counts t USING (class_name)"""

_THRESHOLDS = "(SELECT unnest([0.5, 0.55, 0.6, 0.65, 0.7, 0.75, 0.8, 0.85, 0.9, 0.95]) AS t)"

DETECTION_EVALUATION = "WITH " + MATCHED + f""",
tps AS (
  SELECT m.class_name, m.confidence, th.t,
         CASE WHEN m.t_x1 IS NOT NULL AND m.iou >= th.t AND m.prev_iou < th.t THEN 1 ELSE 0 END AS tp
  FROM matched m CROSS JOIN {_THRESHOLDS} th),
points AS (SELECT class_name, t, confidence, count(*) AS n, sum(tp) AS tp FROM tps GROUP BY ALL),
cum AS (SELECT class_name, t, sum(tp) OVER w AS tp, sum(n) OVER w AS n FROM points
        WINDOW w AS (PARTITION BY class_name, t ORDER BY confidence DESC)),
levels AS (SELECT unnest(range(0, 101)) AS k),
env AS (
  SELECT tc.class_name, th.t, l.k,
         coalesce((SELECT max(c.tp / c.n) FROM cum c WHERE c.class_name = tc.class_name AND c.t = th.t
                   AND c.tp * 100 >= l.k * tc.n_truth), 0.0) AS p
  FROM truth_counts tc CROSS JOIN {_THRESHOLDS} th CROSS JOIN levels l WHERE tc.n_truth > 0),
ap AS (SELECT class_name, t, avg(p) AS ap FROM env GROUP BY ALL),
aps AS (SELECT class_name, max(ap) FILTER (WHERE t = 0.5) AS ap50, avg(ap) AS ap50_95 FROM ap GROUP BY class_name),
counts AS (SELECT class_name, count(*) AS n_det, count(*) FILTER (WHERE is_tp50) AS tp FROM matched GROUP BY class_name),
per_class AS (
  SELECT tc.class_name, CAST(tc.n_truth AS BIGINT) AS n_truth, CAST(coalesce(c.n_det, 0) AS BIGINT) AS n_detections,
         CASE WHEN coalesce(c.n_det, 0) > 0 THEN c.tp / c.n_det END AS precision,
         coalesce(c.tp, 0) / tc.n_truth AS recall, coalesce(a.ap50, 0.0) AS ap50, coalesce(a.ap50_95, 0.0) AS ap50_95
  FROM truth_counts tc LEFT JOIN counts c USING (class_name) LEFT JOIN aps a USING (class_name) WHERE tc.n_truth > 0)
SELECT * FROM per_class
UNION ALL
SELECT 'all', CAST(sum(n_truth) AS BIGINT), CAST(sum(n_detections) AS BIGINT), avg(precision), avg(recall), avg(ap50), avg(ap50_95)
FROM per_class"""

THRESHOLD_SWEEP = "WITH " + MATCHED + """,
ts AS (SELECT unnest(range(0, 15)) AS i),
grid AS (
  SELECT tc.class_name, tc.n_truth, (25 + 5 * ts.i) / 100 AS threshold FROM truth_counts tc CROSS JOIN ts WHERE tc.n_truth > 0),
sums AS (
  SELECT g.class_name, g.threshold, g.n_truth,
         count(m.pos) FILTER (WHERE m.is_tp50) AS tp, count(m.pos) FILTER (WHERE NOT m.is_tp50) AS fp
  FROM grid g LEFT JOIN matched m ON m.class_name = g.class_name AND m.confidence >= g.threshold
  GROUP BY ALL),
scored_t AS (
  SELECT class_name, threshold, tp, fp, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision, tp / n_truth AS recall
  FROM sums),
f AS (SELECT *, coalesce(CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END, 0.0) AS f1
      FROM scored_t)
SELECT *, row_number() OVER (PARTITION BY class_name ORDER BY f1 DESC, threshold) = 1 AS is_best FROM f"""

CONFIDENCE_CALIBRATION = "WITH " + MATCHED + """
SELECT class_name, least(floor(confidence * 10), 9) / 10 AS bin_low, count(*) AS n, avg(confidence) AS mean_confidence,
       avg(CASE WHEN is_tp50 THEN 1.0 ELSE 0.0 END) AS hit_rate
FROM matched GROUP BY ALL"""

MISSED_OBJECTS = "WITH " + MATCHED + """,
found AS (SELECT DISTINCT request_id, class_name, t_x1, t_y1, t_x2, t_y2 FROM matched WHERE is_tp50)
SELECT it.class_name, it.occluded, count(*) AS n_truth, count(*) FILTER (WHERE f.request_id IS NULL) AS n_missed,
       count(*) FILTER (WHERE f.request_id IS NULL) / count(*) AS miss_rate
FROM item_truth it LEFT JOIN found f ON f.request_id = it.request_id AND f.class_name = it.class_name
  AND f.t_x1 = it.t_x1 AND f.t_y1 = it.t_y1 AND f.t_x2 = it.t_x2 AND f.t_y2 = it.t_y2
GROUP BY ALL"""

DETECTION_DRIFT = "WITH " + SCORED + "," + CURATED_ANNOTATIONS + f""",
training AS (SELECT class_name, count(*) / sum(count(*)) OVER () AS share_training FROM curated GROUP BY class_name),
flat AS (SELECT CAST(received_at AS DATE) AS day, unnest(detections).class_name AS class_name FROM scored WHERE status = 200),
daily AS (SELECT day, class_name, count(*) AS n FROM flat WHERE class_name IN {_FIVE} GROUP BY ALL),
days AS (SELECT day, sum(n) AS total FROM daily GROUP BY day),
grid AS (SELECT day, total, unnest(['Car', 'Pedestrian', 'Cyclist', 'Van', 'Truck']) AS class_name FROM days)
SELECT g.day, g.class_name, coalesce(d.n, 0) / g.total AS share_detections, coalesce(t.share_training, 0.0) AS share_training,
       coalesce(d.n, 0) / g.total - coalesce(t.share_training, 0.0) AS difference
FROM grid g LEFT JOIN daily d USING (day, class_name) LEFT JOIN training t USING (class_name)"""
