"""Reference SQL (DuckDB dialect) for the training-run jobs."""


def _name(path: str) -> str:
    return (f"CASE WHEN json_type(j, '{path}') = 'VARCHAR' AND length(json_extract_string(j, '{path}')) > 0 "
            f"THEN json_extract_string(j, '{path}') END")


RESOLVED = f"""
nj AS (SELECT notice_id, CASE WHEN json_valid(payload) THEN CAST(payload AS JSON) END AS j FROM run_notices),
named AS (
  SELECT notice_id,
         coalesce({_name('$.training_job_name')}, {_name('$.TrainingJobName')}, {_name('$.training_job.TrainingJobName')},
                  {_name('$.detail.TrainingJobName')}) AS run_name,
         coalesce({_name('$.model_artifact_s3_uri')}, {_name('$.ModelArtifactS3Uri')}) AS explicit_uri
  FROM nj),
with_uri AS (
  SELECT n.notice_id, n.run_name,
         CASE WHEN n.run_name IS NOT NULL THEN coalesce(n.explicit_uri, r.artifact_uri,
              's3://models-zone/training-output/' || n.run_name || '/output/model.tar.gz') END AS uri
  FROM named n LEFT JOIN (SELECT run_name, artifact_uri FROM run_registry WHERE artifact_uri IS NOT NULL) r USING (run_name)),
parts AS (
  SELECT *, lower(regexp_extract(uri, '^([A-Za-z][A-Za-z0-9+.-]*)://([^/?#]*)([^?#]*)', 1)) AS scheme,
         regexp_extract(uri, '^([A-Za-z][A-Za-z0-9+.-]*)://([^/?#]*)([^?#]*)', 2) AS host,
         regexp_extract(uri, '^([A-Za-z][A-Za-z0-9+.-]*)://([^/?#]*)([^?#]*)', 3) AS path
  FROM with_uri),
resolved AS (
  SELECT notice_id, run_name, uri,
         run_name IS NOT NULL AND coalesce(scheme = 's3' AND host <> '' AND path <> '', false) AS ok,
         host, regexp_replace(path, '^/+', '') AS key
  FROM parts)"""

RESOLVE_RUNS = "WITH " + RESOLVED + """
SELECT notice_id, run_name, uri, CASE WHEN ok THEN host END AS bucket, CASE WHEN ok THEN key END AS key FROM resolved"""

SCANNED = """
members AS (SELECT DISTINCT ON (run_name, member_no) * FROM run_members),
scanned AS (
  SELECT run_name, member_no, member, regexp_replace(member, '^[./]+', '') AS normalized, is_file, size FROM members)"""

SCAN_RUN_ARCHIVES = "WITH " + SCANNED + """
SELECT run_name, member_no, member, normalized, regexp_extract(normalized, '([^/]*)$', 1) AS base_name, is_file, size
FROM scanned"""

PICKED = SCANNED + """,
names AS (SELECT unnest(['results.csv', 'results.png']) AS name),
cands AS (
  SELECT s.run_name, n.name, s.member_no, s.member, s.normalized = 'evaluation/' || n.name AS preferred
  FROM scanned s CROSS JOIN names n
  WHERE s.is_file AND (s.normalized = n.name OR ends_with(s.normalized, '/' || n.name))),
picked AS (
  SELECT run_name, name, member_no, member FROM (
    SELECT *, row_number() OVER (PARTITION BY run_name, name
                                 ORDER BY preferred DESC, CASE WHEN preferred THEN member_no ELSE -member_no END) AS rn
    FROM cands) WHERE rn = 1)"""

PICK_ARTIFACT = "WITH " + PICKED + "\nSELECT run_name, name, member_no, member FROM picked"

RUN_RESULTS_PUBLICATION = "WITH " + RESOLVED + "," + PICKED + """,
runs AS (SELECT DISTINCT run_name FROM resolved WHERE run_name IS NOT NULL),
first_ok AS (SELECT run_name, arg_min(uri, notice_id) AS uri FROM resolved WHERE ok GROUP BY run_name),
chosen AS (
  SELECT run_name, max(member) FILTER (WHERE name = 'results.csv') AS csv_member,
         max(member) FILTER (WHERE name = 'results.png') AS png_member
  FROM picked GROUP BY run_name)
SELECT r.run_name, f.uri, c.csv_member, c.png_member,
       f.uri IS NOT NULL AND c.csv_member IS NOT NULL AND c.png_member IS NOT NULL AS published
FROM runs r LEFT JOIN first_ok f USING (run_name) LEFT JOIN chosen c USING (run_name)"""

PUBLISH_RUN_RESULTS = "WITH " + RESOLVED + "," + PICKED + """,
runs AS (SELECT DISTINCT run_name FROM resolved WHERE ok),
complete AS (SELECT run_name FROM picked WHERE run_name IN (SELECT run_name FROM runs) GROUP BY run_name HAVING count(*) = 2)
SELECT p.run_name, p.name, CASE p.name WHEN 'results.csv' THEN 'text/csv' ELSE 'image/png' END AS content_type,
       CAST(octet_length(m.content) AS BIGINT) AS bytes
FROM picked p JOIN complete USING (run_name) JOIN members m ON m.run_name = p.run_name AND m.member_no = p.member_no"""

_METRICS = """
metric_values AS (
  SELECT run_name, status,
         coalesce(metrics['metrics/precision(B)'], 0.0) AS precision,
         coalesce(metrics['metrics/recall(B)'], 0.0) AS recall,
         coalesce(metrics['metrics/mAP50(B)'], 0.0) AS map50,
         coalesce(metrics['metrics/mAP50-95(B)'], 0.0) AS map50_95
  FROM run_registry)"""

RUN_METRICS = "WITH " + _METRICS + """
SELECT run_name, precision, recall, map50, map50_95,
       'precision=' || printf('%.6f', precision) || chr(10) || 'recall=' || printf('%.6f', recall) || chr(10) ||
       'mAP50=' || printf('%.6f', map50) || chr(10) || 'mAP50-95=' || printf('%.6f', map50_95) AS report
FROM metric_values"""

RUN_LEADERBOARD = "WITH " + _METRICS + """
SELECT CAST(row_number() OVER (ORDER BY map50_95 DESC, run_name) AS INTEGER) AS rank, run_name, map50_95, map50
FROM metric_values WHERE status = 'Completed' ORDER BY map50_95 DESC, run_name LIMIT 10"""
