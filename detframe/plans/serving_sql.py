"""Reference SQL (DuckDB dialect) for the prediction-serving jobs."""

_NUM = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _b64len(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match({expr}, '[A-Za-z0-9+/]*={{0,2}}') AND length({expr}) % 4 = 0 "
            f"THEN CAST(length({expr}) // 4 * 3 - (length({expr}) - length(replace({expr}, '=', ''))) AS BIGINT) END")


DECODED = f"""
req AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at) AS rn FROM predict_requests)
  WHERE rn = 1),
d0 AS (
  SELECT request_id, received_at, body,
         coalesce(list_filter(map_entries(headers), lambda e: lower(e.key) = 'content-type')[1].value,
                  'application/json') AS htype,
         coalesce(is_base64, false) AS b64
  FROM req),
d1 AS (SELECT *, b64 AND starts_with(htype, 'image/') AS is_bin, trim(body, ' \t\r\n') AS tb FROM d0),
d2 AS (SELECT *, CASE WHEN NOT is_bin AND json_valid(tb) AND starts_with(tb, '{{') THEN CAST(tb AS JSON) END AS j FROM d1),
d3 AS (
  SELECT *, j IS NOT NULL AS is_obj,
         json_type(j, '$.s3_bucket') IS NOT NULL AND json_type(j, '$.s3_key') IS NOT NULL AS has_ref,
         json_type(j, '$.image_base64') AS b64_type,
         json_type(j, '$.confidence_threshold') AS thr_type,
         trim(json_extract_string(j, '$.confidence_threshold'), ' \t\r\n') AS thr_text
  FROM d2),
decoded AS (
  SELECT request_id, received_at,
         CASE WHEN is_bin THEN 'binary-body' WHEN is_obj AND has_ref THEN 's3-reference'
              WHEN is_obj AND b64_type IS NOT NULL THEN 'json-base64' END AS source,
         CASE WHEN is_obj AND (has_ref OR b64_type IS NOT NULL) THEN coalesce(json_extract_string(j, '$.content_type'), 'image/png') ELSE htype END AS content_type,
         CASE WHEN is_obj AND has_ref THEN json_extract_string(j, '$.s3_bucket') END AS s3_bucket,
         CASE WHEN is_obj AND has_ref THEN json_extract_string(j, '$.s3_key') END AS s3_key,
         CASE WHEN is_bin THEN {_b64len('body')}
              WHEN is_obj AND NOT has_ref AND b64_type = 'VARCHAR' THEN {_b64len("json_extract_string(j, '$.image_base64')")}
         END AS decoded_bytes,
         CASE WHEN is_bin THEN 0.7
              WHEN is_obj THEN CASE WHEN thr_type IS NULL THEN 0.7
                                    WHEN thr_type IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(j, '$.confidence_threshold') AS DOUBLE)
                                    WHEN thr_type = 'VARCHAR' AND regexp_matches(thr_text, {_NUM}) THEN CAST(thr_text AS DOUBLE) END
         END AS threshold,
         CASE WHEN is_bin THEN 'binary' WHEN is_obj THEN 'object' ELSE 'other' END AS body_kind
  FROM d3)"""

DECODE_REQUESTS = "WITH " + DECODED + """
SELECT request_id, source, content_type, s3_bucket, s3_key, decoded_bytes, threshold FROM decoded"""

VALIDATED = DECODED + """,
objects AS (SELECT DISTINCT bucket, key, size FROM image_objects),
joined AS (
  SELECT d.*, o.bucket IS NOT NULL AS found,
         CASE WHEN d.source = 's3-reference' THEN o.size ELSE d.decoded_bytes END AS image_size
  FROM decoded d LEFT JOIN objects o ON d.source = 's3-reference' AND o.bucket = d.s3_bucket AND o.key = d.s3_key),
validated AS (
  SELECT *,
         CASE WHEN body_kind = 'binary' AND decoded_bytes IS NULL THEN 400
              WHEN body_kind = 'other' THEN 400
              WHEN threshold IS NULL OR isnan(threshold) OR isinf(threshold) OR threshold < 0 OR threshold > 1 THEN 400
              WHEN source IS NULL THEN 400
              WHEN source = 's3-reference' AND coalesce(s3_bucket NOT IN ('detector-input'), true) THEN 400
              WHEN source = 'json-base64' AND decoded_bytes IS NULL THEN 400
              WHEN coalesce(image_size > 6000000, false) THEN 400
              WHEN source = 's3-reference' AND NOT found THEN 500
              ELSE 200 END AS status
  FROM joined)"""

VALIDATE_REQUESTS = "WITH " + VALIDATED + """
SELECT request_id, status, source, threshold FROM validated"""

RESOLVE_IMAGE_REFS = "WITH " + VALIDATED + """
SELECT request_id, s3_bucket, s3_key, found, CASE WHEN found THEN image_size END AS size, content_type
FROM validated WHERE source = 's3-reference'"""

NORMALIZED = """
resp AS (SELECT DISTINCT request_id, response FROM model_responses),
rj AS (SELECT request_id, response, CASE WHEN json_valid(response) THEN CAST(response AS JSON) END AS j FROM resp),
arr AS (
  SELECT request_id, response,
         CASE WHEN json_type(j) = 'ARRAY' THEN j
              WHEN json_type(j, '$.detections') = 'ARRAY' THEN json_extract(j, '$.detections')
              WHEN json_type(j, '$.predictions') = 'ARRAY' THEN json_extract(j, '$.predictions') END AS a
  FROM rj),
els AS (SELECT request_id, response, from_json(a, '["json"]') AS l FROM arr WHERE a IS NOT NULL),
ex AS (SELECT request_id, response, unnest(l) AS e, generate_subscripts(l, 1) AS pos FROM els),
raw_dets AS (
  SELECT request_id, response, pos,
         struct_pack(
           class_id := coalesce(TRY_CAST(json_extract_string(e, '$.class_id') AS INTEGER),
                                CASE WHEN json_type(e, '$.class') IN ('UBIGINT', 'BIGINT')
                                     THEN TRY_CAST(json_extract_string(e, '$.class') AS INTEGER) END),
           class_name := coalesce(json_extract_string(e, '$.class_name'), json_extract_string(e, '$.class'), 'Unknown'),
           confidence := coalesce(TRY_CAST(json_extract_string(e, '$.confidence') AS DOUBLE),
                                  TRY_CAST(json_extract_string(e, '$.score') AS DOUBLE), 0.0),
           bbox := CASE WHEN json_type(e, '$.bbox') = 'ARRAY'
                        THEN list_transform(from_json(json_extract(e, '$.bbox'), '["json"]'),
                                            lambda x: TRY_CAST(json_extract_string(x, '$') AS DOUBLE)) END) AS d
  FROM ex WHERE json_type(e) = 'OBJECT'),
agg AS (SELECT request_id, response, list(d ORDER BY pos) AS detections FROM raw_dets GROUP BY request_id, response),
normalized AS (
  SELECT r.request_id, r.response, coalesce(a.detections, []) AS detections, CAST(len(coalesce(a.detections, [])) AS INTEGER) AS n
  FROM resp r LEFT JOIN agg a ON a.request_id = r.request_id AND a.response = r.response)"""

NORMALIZE_DETECTIONS = "WITH " + NORMALIZED + "\nSELECT request_id, response, detections, n FROM normalized"

SCORED = VALIDATED + "," + NORMALIZED + """,
chosen AS (
  SELECT request_id, response FROM (
    SELECT request_id, response, row_number() OVER (PARTITION BY request_id ORDER BY responded_at DESC, response DESC) AS rn
    FROM (SELECT DISTINCT request_id, responded_at, response FROM model_responses))
  WHERE rn = 1),
answered AS (
  SELECT v.*, c.response,
         CASE WHEN v.status = 200 AND c.response IS NULL THEN 500
              WHEN v.status = 200 AND json_valid(c.response) AND json_type(CAST(c.response AS JSON)) = 'OBJECT'
                   AND json_type(CAST(c.response AS JSON), '$.error') IS NOT NULL THEN 500
              ELSE v.status END AS final_status
  FROM validated v LEFT JOIN chosen c USING (request_id)),
kept_dets AS (
  SELECT a.request_id, a.received_at, a.final_status AS status, a.source, a.threshold,
         CASE WHEN a.final_status = 200 THEN list_filter(n.detections, lambda d: d.confidence >= a.threshold) END AS kept
  FROM answered a LEFT JOIN normalized n ON n.request_id = a.request_id AND n.response = a.response),
scored AS (
  SELECT request_id, received_at, status, source, threshold,
         CAST(len(kept) AS INTEGER) AS count,
         CASE WHEN kept IS NULL THEN NULL
              WHEN len(kept) = 0 THEN 'Detectados: 0 objetos con confianza >' || printf('%.1f', threshold)
              ELSE 'Detectados: ' || array_to_string(list_transform(
                     list_sort(list_distinct(list_transform(kept, lambda d: d.class_name))),
                     lambda nm: CAST(len(list_filter(kept, lambda d: d.class_name = nm)) AS VARCHAR) || ' ' || nm), ', ')
                   || ' con confianza >' || printf('%.1f', threshold) END AS summary,
         kept AS detections
  FROM kept_dets)"""

REQUEST_SCORING = "WITH " + SCORED + """
SELECT request_id, status, source, threshold, count, summary, detections FROM scored"""

FILTER_CONFIDENCE = "WITH " + SCORED + """
SELECT request_id, threshold, detections AS kept, count AS n_kept FROM scored WHERE status = 200"""

SUMMARIZE_DETECTIONS = "WITH " + SCORED + """
SELECT request_id, summary, count FROM scored WHERE status = 200"""

CLASS_COUNTS = "WITH " + SCORED + """,
flat AS (SELECT CAST(received_at AS DATE) AS day, unnest(detections).class_name AS class_name FROM scored WHERE status = 200)
SELECT day, class_name, count(*) AS n FROM flat GROUP BY day, class_name"""

REQUEST_OUTCOMES_DAILY = "WITH " + SCORED + """
SELECT CAST(received_at AS DATE) AS day, source, status, count(*) AS n_requests,
       CAST(coalesce(sum(count), 0) AS BIGINT) AS n_detections
FROM scored GROUP BY ALL"""

ENDPOINT_LATENCY_DAILY = """
WITH r AS (SELECT DISTINCT * FROM model_responses)
SELECT endpoint_name, CAST(responded_at AS DATE) AS day, count(*) AS n,
       count(*) FILTER (WHERE json_valid(response) AND json_type(CAST(response AS JSON)) = 'OBJECT'
                        AND json_type(CAST(response AS JSON), '$.error') IS NOT NULL) AS n_errors,
       avg(latency_ms) AS mean_ms, max(latency_ms) AS max_ms
FROM r GROUP BY ALL"""
