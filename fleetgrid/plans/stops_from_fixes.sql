WITH usable AS (
  SELECT * FROM fixes
  WHERE truck_no IS NOT NULL AND ts IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
    AND abs(lat) < 90 AND NOT (lat = 0 AND lon = 0)),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY plan_no, truck_no, ts ORDER BY received_at DESC NULLS LAST,
                                 lat DESC NULLS LAST, lon DESC NULLS LAST, speed DESC NULLS LAST) AS rn FROM usable) t
  WHERE rn = 1 AND speed IS NOT NULL AND speed >= 0),
marked AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR lag(speed) OVER w > 0
                   OR ts - lag(ts) OVER w > INTERVAL 10 MINUTE THEN 1 ELSE 0 END AS starts
  FROM latest WINDOW w AS (PARTITION BY plan_no, truck_no ORDER BY ts)),
runs AS (
  SELECT *, sum(starts) OVER (PARTITION BY plan_no, truck_no ORDER BY ts) AS run FROM marked)
SELECT plan_no, truck_no, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_fixes,
       avg(6378137.0 * radians(lon)) AS x, avg(6378137.0 * ln(tan(pi() / 4 + radians(lat) / 2))) AS y
FROM runs WHERE speed = 0 GROUP BY plan_no, truck_no, run
HAVING max(ts) - min(ts) >= INTERVAL 3 MINUTE
