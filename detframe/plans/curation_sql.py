"""Reference SQL (DuckDB dialect) stating what the curation jobs return.

Each constant is a complete query over the raw tables registered as views
under their table names; the tests compare the Spark jobs with them.
"""

# Raw lines with their image id and whitespace-split tokens.
TOKENIZED_LINES = r"""
tokenized AS (
  SELECT file_path, line_no, value,
         CASE WHEN regexp_matches(file_path, '[\r\n]$') THEN ''
              ELSE regexp_extract(file_path, '([0-9]+)\.txt$', 1) END AS image_id,
         regexp_split_to_array(value, '[ \t\r\n]+') AS t
  FROM label_lines)"""

_NUM = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _float(i: int) -> str:
    return f"CASE WHEN regexp_matches(coalesce(t[{i + 1}], ''), {_NUM}) THEN TRY_CAST(t[{i + 1}] AS FLOAT) END"


_FIELDS = ["truncated", "occluded", "alpha", "x1", "y1", "x2", "y2", "height", "width", "length", "x", "y", "z", "rotation_y"]
_FIELD_SQL = ",\n         ".join(
    (f"CASE WHEN regexp_matches(coalesce(t[3], ''), {_NUM}) THEN TRY_CAST(trunc(TRY_CAST(t[3] AS DOUBLE)) AS INTEGER) END AS occluded"
     if name == "occluded" else f"{_float(i)} AS {name}")
    for i, name in enumerate(_FIELDS, start=1)
)

PARSED_LINES = TOKENIZED_LINES + f""",
parsed AS (
  SELECT file_path, line_no, value, image_id, t[1] AS class_name,
         {_FIELD_SQL}
  FROM tokenized)"""

CURATED_ANNOTATIONS = PARSED_LINES + """,
kept AS (
  SELECT *, x2 - x1 AS bbox_width, y2 - y1 AS bbox_height
  FROM parsed WHERE class_name IN ('Car', 'Pedestrian', 'Cyclist', 'Van', 'Truck')),
curated AS (
  SELECT image_id, class_name, truncated, occluded, alpha, x1, y1, x2, y2, height, width, length, x, y, z,
         rotation_y, bbox_width, bbox_height, bbox_width * bbox_height AS bbox_area,
         CAST(x1 AS DOUBLE) + CAST(bbox_width AS DOUBLE) / 2 AS center_x_pixels,
         CAST(y1 AS DOUBLE) + CAST(bbox_height AS DOUBLE) / 2 AS center_y_pixels,
         line_no
  FROM kept)"""

LABEL_ETL = "WITH " + CURATED_ANNOTATIONS + "\nSELECT * FROM curated"

WITH_IMAGE_ID = "WITH " + TOKENIZED_LINES + "\nSELECT file_path, line_no, value, image_id FROM tokenized"

PARSE_LABELS = "WITH " + PARSED_LINES + "\nSELECT file_path, line_no, class_name, " + ", ".join(_FIELDS) + " FROM parsed"

FILTER_CLASSES = "WITH " + PARSED_LINES + """
SELECT file_path, line_no, class_name, x1, y1, x2, y2 FROM parsed
WHERE class_name IN ('Car', 'Pedestrian', 'Cyclist', 'Van', 'Truck')"""

BOX_GEOMETRY = "WITH " + PARSED_LINES + """
SELECT file_path, line_no, x2 - x1 AS bbox_width, y2 - y1 AS bbox_height,
       (x2 - x1) * (y2 - y1) AS bbox_area,
       CAST(x1 AS DOUBLE) + CAST(x2 - x1 AS DOUBLE) / 2 AS center_x_pixels,
       CAST(y1 AS DOUBLE) + CAST(y2 - y1 AS DOUBLE) / 2 AS center_y_pixels
FROM parsed WHERE class_name IN ('Car', 'Pedestrian', 'Cyclist', 'Van', 'Truck')"""

ETL_METRICS = "WITH " + CURATED_ANNOTATIONS + """
SELECT (SELECT count(DISTINCT image_id) FROM curated) AS processed_images,
       (SELECT count(*) FROM curated) AS processed_annotations,
       (SELECT coalesce(avg(length(value)), 0.0) FROM label_lines) AS avg_file_size,
       0 AS failed_images"""

CLASS_STATISTICS = "WITH " + CURATED_ANNOTATIONS + """
SELECT class_name, count(*) AS n_annotations, count(DISTINCT image_id) AS n_images, avg(bbox_area) AS mean_area
FROM curated GROUP BY class_name"""

TOKENIZED_REASONS = TOKENIZED_LINES + f""",
reasons AS (
  SELECT file_path,
         CASE WHEN trim(value, ' \t\r\n') = '' THEN 'blank'
              WHEN regexp_matches(value, '^[ \t\r\n]') THEN 'leading_space'
              WHEN coalesce(t[1] NOT IN ('Car', 'Pedestrian', 'Cyclist', 'Van', 'Truck'), true) THEN 'other_class'
              WHEN len(t) < 15 THEN 'short'
              WHEN NOT list_bool_and(list_transform(t[2:15], lambda x: regexp_matches(x, {_NUM}))) THEN 'bad_number'
              WHEN len(t) > 15 THEN 'extra_tokens'
              WHEN ({_float(6)}) < ({_float(4)}) OR ({_float(7)}) < ({_float(5)}) THEN 'inverted_box'
              ELSE 'ok' END AS reason
  FROM tokenized)"""

MALFORMED_LABEL_REPORT = "WITH " + TOKENIZED_REASONS + """
SELECT reason, count(*) AS n_lines, count(DISTINCT file_path) AS n_files FROM reasons GROUP BY reason"""

LABEL_FILE_INVENTORY = "WITH " + TOKENIZED_LINES + """,
per_line AS (SELECT file_path, image_id, line_no, value, count(*) AS copies FROM tokenized GROUP BY ALL)
SELECT file_path, image_id, CAST(sum(copies) AS BIGINT) AS n_lines, count(*) AS n_distinct_lines,
       CAST(sum(length(value)) AS BIGINT) AS n_chars, max(line_no) AS max_line_no
FROM per_line GROUP BY file_path, image_id"""

DUPLICATE_LABEL_FILES = "WITH " + TOKENIZED_LINES + """,
per_file AS (
  SELECT image_id, file_path, count(*) AS rows, count(DISTINCT (line_no, value)) AS pairs,
         count(*) > count(DISTINCT line_no) AS repeats_position
  FROM tokenized GROUP BY image_id, file_path),
per_image AS (
  SELECT image_id, count(DISTINCT (line_no, value)) AS n_distinct_rows FROM tokenized GROUP BY image_id)
SELECT f.image_id, count(*) AS n_files, CAST(sum(rows) AS BIGINT) AS n_rows, any_value(i.n_distinct_rows) AS n_distinct_rows,
       bool_and(f.pairs = i.n_distinct_rows) AS same_content
FROM per_file f JOIN per_image i USING (image_id)
GROUP BY f.image_id
HAVING count(*) > 1 OR bool_or(repeats_position)"""

DISTINCT_IMAGES = "WITH " + CURATED_ANNOTATIONS + "\nSELECT DISTINCT image_id FROM curated"

CROWDED_IMAGES = "WITH " + CURATED_ANNOTATIONS + """,
per_image AS (SELECT image_id, count(*) AS n_annotations, count(DISTINCT class_name) AS n_classes FROM curated GROUP BY image_id)
SELECT CAST(row_number() OVER (ORDER BY n_annotations DESC, image_id) AS INTEGER) AS rank, image_id, n_annotations, n_classes
FROM per_image ORDER BY n_annotations DESC, image_id LIMIT 20"""

OBJECTS_PER_IMAGE_HISTOGRAM = "WITH " + CURATED_ANNOTATIONS + """,
per_image AS (SELECT image_id, count(*) AS objects FROM curated GROUP BY image_id)
SELECT objects, count(*) AS n_images FROM per_image GROUP BY objects"""

WRITE_METRICS_VALUES = "WITH " + CURATED_ANNOTATIONS + """
SELECT metric_name, value, unit FROM (
  SELECT 'ProcessedImages' AS metric_name, CAST(count(DISTINCT image_id) AS DOUBLE) AS value, 'Count' AS unit FROM curated
  UNION ALL SELECT 'FailedImages', 0.0, 'Count'
  UNION ALL SELECT 'ProcessedAnnotations', CAST(count(*) AS DOUBLE), 'Count' FROM curated
  UNION ALL SELECT 'AvgFileSize', coalesce(avg(length(value)), 0.0), 'Bytes' FROM label_lines)"""

LABEL_FILE_QUARANTINE = "WITH " + TOKENIZED_REASONS.replace("  SELECT file_path,\n", "  SELECT file_path, image_id,\n", 1) + """
SELECT file_path, image_id, count(*) AS n_lines,
       count(*) FILTER (WHERE reason IN ('leading_space', 'short', 'bad_number', 'inverted_box')) AS n_damaged,
       count(*) FILTER (WHERE reason IN ('leading_space', 'short', 'bad_number', 'inverted_box')) / count(*) AS damaged_share,
       count(*) FILTER (WHERE reason IN ('leading_space', 'short', 'bad_number', 'inverted_box')) / count(*) > 0.2 AS quarantined
FROM reasons GROUP BY file_path, image_id"""

LABEL_ETL_RUNS = "WITH " + TOKENIZED_LINES + """,
foldered AS (
  SELECT *, regexp_extract(file_path, '^(.*)/[^/]*$', 1, 's') AS folder,
         coalesce(t[1] IN ('Car', 'Pedestrian', 'Cyclist', 'Van', 'Truck'), false) AS kept
  FROM tokenized),
runs AS (
  SELECT folder, CAST(count(DISTINCT CASE WHEN kept THEN image_id END) AS DOUBLE) AS images,
         CAST(count(*) FILTER (kept) AS DOUBLE) AS annotations, avg(length(value)) AS size, 0.0 AS failed
  FROM foldered GROUP BY folder
  UNION ALL SELECT 'store://lake-raw/labels_missing', 0, 0, 0, 1)
SELECT folder, 'ProcessedImages' AS metric_name, images AS value, 'Count' AS unit FROM runs
UNION ALL SELECT folder, 'ProcessedAnnotations', annotations, 'Count' FROM runs
UNION ALL SELECT folder, 'FailedImages', failed, 'Count' FROM runs
UNION ALL SELECT folder, 'AvgFileSize', size, 'Bytes' FROM runs"""
