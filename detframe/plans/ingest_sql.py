"""Reference SQL (DuckDB dialect) for the ingest jobs."""

OBJECTS = r"""
objects AS (
  SELECT substr(path, length('/data/detection/training/') + 1) AS key, size FROM source_files
  WHERE (starts_with(path, '/data/detection/training/image_2/') AND ends_with(path, '.png'))
     OR (starts_with(path, '/data/detection/training/label_2/') AND ends_with(path, '.txt'))),
images AS (SELECT regexp_extract(key, '^image_2/([^/]+)\.png$', 1) AS stem, key AS image_key, size AS image_size
           FROM objects WHERE regexp_matches(key, '^image_2/([^/]+)\.png$')),
labels AS (SELECT regexp_extract(key, '^label_2/([^/]+)\.txt$', 1) AS stem, key AS label_key, size AS label_size
           FROM objects WHERE regexp_matches(key, '^label_2/([^/]+)\.txt$')),
pairs AS (SELECT stem, image_key, label_key, image_size, label_size FROM images JOIN labels USING (stem)),
plan AS (
  SELECT f.stem, f.kind, f.key, f.size,
         CASE WHEN s.key IS NOT NULL THEN 'skip' ELSE 'upload' END AS action
  FROM (SELECT stem, 'image' AS kind, 'images/' || stem || '.png' AS key, image_size AS size FROM pairs
        UNION ALL SELECT stem, 'label', 'labels/' || stem || '.txt', label_size FROM pairs) f
  LEFT JOIN store_listing s ON s.key = f.key AND s.size = f.size)"""

LIST_OBJECTS = "WITH " + OBJECTS + "\nSELECT key, size FROM objects"

PAIR_IMAGES_LABELS = "WITH " + OBJECTS + "\nSELECT * FROM pairs"

UNLABELED_IMAGES = "WITH " + OBJECTS + """
SELECT stem, image_key, image_size AS size FROM images WHERE stem NOT IN (SELECT stem FROM labels)"""

PLAN_SYNC = "WITH " + OBJECTS + "\nSELECT kind, key, size, action FROM plan"

FIRST_N_PAIRS = "WITH " + OBJECTS + "\nSELECT stem, image_key, label_key FROM pairs ORDER BY image_key LIMIT 100"

SYNC_REPORT = "WITH " + OBJECTS + """
SELECT count(*) FILTER (WHERE kind = 'image' AND action = 'upload') AS images_uploaded,
       count(*) FILTER (WHERE kind = 'image' AND action = 'skip') AS images_skipped,
       count(*) FILTER (WHERE kind = 'label' AND action = 'upload') AS labels_uploaded,
       count(*) FILTER (WHERE kind = 'label' AND action = 'skip') AS labels_skipped,
       CAST(0 AS BIGINT) AS failed,
       coalesce(sum(size), 0) / 1048576.0 AS total_mib
FROM plan"""

INGEST_SYNC = "WITH " + OBJECTS + "\nSELECT stem, kind, key, size, action FROM plan"
