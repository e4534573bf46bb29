WITH t AS (
  SELECT src_file, line_no, line, regexp_replace(line, '\r$', '') AS text FROM fix_lines),
f AS (
  SELECT *, string_split(text, ',') AS parts FROM t),
g AS (
  SELECT src_file, line_no, line, text, len(parts) AS n,
         regexp_replace(parts[1], '^"(.*)"$', '\1', 's') AS f0,
         regexp_replace(parts[2], '^"(.*)"$', '\1', 's') AS f1,
         regexp_replace(parts[3], '^"(.*)"$', '\1', 's') AS f2,
         regexp_replace(parts[4], '^"(.*)"$', '\1', 's') AS f3,
         regexp_replace(parts[5], '^"(.*)"$', '\1', 's') AS f4,
         regexp_replace(parts[6], '^"(.*)"$', '\1', 's') AS f5
  FROM f),
p AS (
  SELECT *,
    CASE WHEN regexp_full_match(f2, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(f2, '%Y-%m-%d %H:%M:%S') END AS ts,
    CASE WHEN regexp_full_match(f3, '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(f3 AS DOUBLE) END AS lat,
    CASE WHEN regexp_full_match(f4, '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(f4 AS DOUBLE) END AS lon,
    CASE WHEN regexp_full_match(f5, '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(f5 AS DOUBLE) END AS speed
  FROM g),
c AS (
  SELECT *,
    CASE WHEN text = '' THEN 'empty'
         WHEN f0 = 'plan_no' THEN 'header'
         WHEN n < 5 THEN 'too_few_fields'
         WHEN ts IS NULL THEN 'bad_time'
         WHEN lat IS NULL OR lon IS NULL THEN 'bad_coordinate'
         WHEN coalesce(f5, '') <> '' AND speed IS NULL THEN 'bad_speed'
         ELSE 'valid' END AS status
  FROM p),
loaded AS (
  SELECT src_file, line_no, f0 AS plan_no, f1 AS truck_no, ts, lat, lon, speed
  FROM c WHERE status = 'valid')
SELECT src_file, count(*) AS n_lines,
       count(*) FILTER (WHERE status = 'header') AS n_headers,
       count(*) FILTER (WHERE status = 'empty') AS n_empty,
       count(*) FILTER (WHERE status = 'valid') AS n_loaded,
       count(*) FILTER (WHERE status IN ('too_few_fields', 'bad_time', 'bad_coordinate', 'bad_speed')) AS n_bad
FROM c GROUP BY src_file
