"""Reference SQL (DuckDB dialect) for the training-set jobs."""

from detframe.plans.curation_sql import CURATED_ANNOTATIONS

POPULATION = CURATED_ANNOTATIONS + """,
population AS (SELECT DISTINCT image_id FROM curated)"""

SAMPLE_IMAGES = "WITH " + POPULATION + """
SELECT image_id, row_number() OVER (ORDER BY md5('sample:42:' || image_id), image_id) AS rank FROM population"""

SPLITS = POPULATION + """,
ranked AS (
  SELECT image_id, row_number() OVER (ORDER BY md5('42:' || image_id), image_id) AS r, count(*) OVER () AS total
  FROM population),
splits AS (SELECT image_id, CASE WHEN r <= floor(0.8 * total) THEN 'train' ELSE 'val' END AS split FROM ranked)"""

SPLIT_TRAIN_VAL = "WITH " + SPLITS + "\nSELECT image_id, split FROM splits"

_SIZES_BODY = """
  SELECT bucket, key, valid,
         CASE WHEN valid THEN CAST(('0x' || substr(hex(head), 33, 8)) AS BIGINT) END AS img_w,
         CASE WHEN valid THEN CAST(('0x' || substr(hex(head), 41, 8)) AS BIGINT) END AS img_h
  FROM (SELECT DISTINCT bucket, key, head,
               coalesce(octet_length(head) >= 24 AND substr(hex(head), 1, 16) = '89504E470D0A1A0A', false) AS valid
        FROM image_objects)"""

IMAGE_SIZES = _SIZES_BODY

SIZED = SPLITS + """,
sizes AS (""" + _SIZES_BODY + """),
images AS (
  SELECT s.image_id, s.split, z.img_w, z.img_h
  FROM splits s LEFT JOIN sizes z ON z.bucket = 'lake-raw' AND z.key = 'images/' || s.image_id || '.png'),
attached AS (
  SELECT c.*, i.split, i.img_w, i.img_h, (i.img_w IS NULL OR i.img_h IS NULL) AS missing
  FROM curated c JOIN images i USING (image_id)),
normalized AS (
  SELECT *, center_x_pixels / CAST(img_w AS DOUBLE) AS cx, center_y_pixels / CAST(img_h AS DOUBLE) AS cy,
         CAST(bbox_width AS DOUBLE) / CAST(img_w AS DOUBLE) AS w, CAST(bbox_height AS DOUBLE) / CAST(img_h AS DOUBLE) AS h
  FROM attached),
encoded AS (
  SELECT *, CASE class_name WHEN 'Car' THEN 0 WHEN 'Pedestrian' THEN 1 WHEN 'Cyclist' THEN 2
                            WHEN 'Van' THEN 3 WHEN 'Truck' THEN 4 END AS class_id,
         concat_ws(' ', CAST(CASE class_name WHEN 'Car' THEN 0 WHEN 'Pedestrian' THEN 1 WHEN 'Cyclist' THEN 2
                                   WHEN 'Van' THEN 3 WHEN 'Truck' THEN 4 END AS VARCHAR),
                   printf('%.6f', round_even(cx * 1e6, 0) / 1e6), printf('%.6f', round_even(cy * 1e6, 0) / 1e6),
                   printf('%.6f', round_even(w * 1e6, 0) / 1e6), printf('%.6f', round_even(h * 1e6, 0) / 1e6)) AS text
  FROM normalized WHERE NOT missing),
bodies AS (
  SELECT image_id, any_value(split) AS split, string_agg(text, chr(10) ORDER BY line_no, text) AS body
  FROM encoded GROUP BY image_id
  HAVING NOT bool_or(cx IS NULL OR cy IS NULL OR w IS NULL OR h IS NULL)),
status AS (
  SELECT image_id, any_value(split) AS split,
         CASE WHEN bool_or(missing) THEN 'missing image'
              WHEN bool_or(x1 IS NULL OR y1 IS NULL OR x2 IS NULL OR y2 IS NULL
                           OR cx IS NULL OR cy IS NULL OR w IS NULL OR h IS NULL) THEN 'invalid box' END AS error
  FROM normalized GROUP BY image_id)"""

ATTACH_IMAGES = "WITH " + SIZED + "\nSELECT image_id, line_no, class_name, split, img_w, img_h, missing FROM attached"

ENCODE_CLASSES = "WITH " + CURATED_ANNOTATIONS + """
SELECT image_id, line_no, class_name, CASE class_name WHEN 'Car' THEN 0 WHEN 'Pedestrian' THEN 1 WHEN 'Cyclist' THEN 2
                                      WHEN 'Van' THEN 3 WHEN 'Truck' THEN 4 END AS class_id
FROM curated"""

NORMALIZE_BOXES = "WITH " + SIZED + "\nSELECT image_id, line_no, class_name, cx, cy, w, h FROM normalized"

BUILD_LABEL_FILES = "WITH " + SIZED + "\nSELECT image_id, split, body FROM bodies"

EXPORT_DATASET = "WITH " + SIZED + """
SELECT image_id, split, error IS NULL AS ok, error,
       (SELECT count(*) FROM status WHERE error IS NOT NULL) = 0 AS manifest_written
FROM status"""

DATASET_PREPARATION = "WITH " + SIZED + """
SELECT s.image_id, s.split, s.error IS NULL AS ok, s.error, CASE WHEN s.error IS NULL THEN b.body END AS body
FROM status s LEFT JOIN bodies b USING (image_id)"""

DATASET_INVENTORY = "WITH " + SIZED + """,
ok AS (SELECT split FROM status WHERE error IS NULL),
counts AS (
  SELECT count(*) FILTER (WHERE split = 'train') AS train_images, count(*) FILTER (WHERE split = 'val') AS val_images,
         count(*) FILTER (WHERE split = 'train') AS train_labels, count(*) FILTER (WHERE split = 'val') AS val_labels,
         (SELECT count(*) FROM status WHERE error IS NOT NULL) = 0 AS has_manifest
  FROM ok)
SELECT *, train_images + val_images + train_labels + val_labels + 1 AS total_objects FROM counts"""

VALIDATE_DATASET = DATASET_INVENTORY.replace(
    "SELECT *, train_images + val_images + train_labels + val_labels + 1 AS total_objects FROM counts",
    """SELECT CASE WHEN NOT has_manifest THEN 'missing manifest' WHEN train_images <= 0 THEN 'no train images'
            WHEN val_images <= 0 THEN 'no val images' END IS NULL AS ok,
       CASE WHEN NOT has_manifest THEN 'missing manifest' WHEN train_images <= 0 THEN 'no train images'
            WHEN val_images <= 0 THEN 'no val images' END AS reason
FROM counts""")

CLASS_BALANCE_BY_SPLIT = "WITH " + SPLITS + """,
counts AS (
  SELECT split, class_name, count(*) AS n_annotations, count(DISTINCT image_id) AS n_images
  FROM curated JOIN splits USING (image_id) GROUP BY split, class_name)
SELECT *, n_annotations / sum(n_annotations) OVER (PARTITION BY split) AS share FROM counts"""

IMAGE_LABEL_COVERAGE = "WITH " + CURATED_ANNOTATIONS + r""",
stored AS (SELECT DISTINCT regexp_extract(key, '^images/([0-9]+)\.png$', 1) AS image_id FROM image_objects
           WHERE bucket = 'lake-raw' AND regexp_matches(key, '^images/[0-9]+\.png$')),
labelled AS (SELECT DISTINCT image_id FROM curated WHERE image_id <> '')
SELECT coalesce(s.image_id, l.image_id) AS image_id, CASE WHEN l.image_id IS NULL THEN 'no_labels' ELSE 'no_image' END AS status
FROM stored s FULL OUTER JOIN labelled l ON s.image_id = l.image_id
WHERE s.image_id IS NULL OR l.image_id IS NULL"""

OUT_OF_FRAME_BOXES = "WITH " + CURATED_ANNOTATIONS + """,
sizes AS (""" + _SIZES_BODY + """),
sized AS (
  SELECT c.*, z.img_w, z.img_h FROM curated c
  JOIN sizes z ON z.bucket = 'lake-raw' AND z.key = 'images/' || c.image_id || '.png' AND z.valid
  WHERE x1 IS NOT NULL AND y1 IS NOT NULL AND x2 IS NOT NULL AND y2 IS NOT NULL),
flagged AS (
  SELECT image_id, line_no, class_name, img_w, img_h,
         CASE WHEN x2 < x1 OR y2 < y1 THEN 'inverted' WHEN x2 = x1 OR y2 = y1 THEN 'empty'
              WHEN x1 < 0 OR y1 < 0 OR x2 > img_w OR y2 > img_h THEN 'outside' END AS problem
  FROM sized)
SELECT image_id, line_no, class_name, problem, img_w, img_h FROM flagged WHERE problem IS NOT NULL"""

CROWDED_IMAGE_SPLIT_AUDIT = "WITH " + SPLITS + """,
counted AS (SELECT image_id, split, count(*) AS n_annotations FROM curated JOIN splits USING (image_id) GROUP BY ALL),
typical AS (SELECT split, median(n_annotations) AS typical_count FROM counted GROUP BY split)
SELECT image_id, split, n_annotations, typical_count, n_annotations / typical_count AS ratio
FROM counted JOIN typical USING (split) WHERE n_annotations > 10 * typical_count"""

COLD_STORAGE_FORECAST = "WITH " + CURATED_ANNOTATIONS + """,
moved AS (
  SELECT CAST(o.last_modified + INTERVAL 2160 HOUR AS DATE) AS day, o.key, count(*) AS n
  FROM (SELECT DISTINCT key, last_modified FROM image_objects WHERE bucket = 'lake-raw') o
  JOIN curated c ON o.key = 'images/' || c.image_id || '.png' GROUP BY ALL)
SELECT day, count(*) AS n_images, CAST(sum(n) AS BIGINT) AS n_annotations,
       sum(sum(n)) OVER (ORDER BY day) / (SELECT sum(n) FROM moved) AS cold_share
FROM moved GROUP BY day"""
