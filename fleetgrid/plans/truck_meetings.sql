WITH located AS (
  SELECT DISTINCT truck_no, ts, lat, lon FROM fixes
  WHERE truck_no IS NOT NULL AND ts IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)),
pairs AS (
  SELECT a.truck_no AS truck_a, b.truck_no AS truck_b, greatest(a.ts, b.ts) AS ts,
         2 * 6370996.81 * asin(sqrt(least(1.0,
           pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2)))) AS dist_m
  FROM located a JOIN located b
    ON b.ts BETWEEN a.ts - INTERVAL 2 MINUTE AND a.ts + INTERVAL 2 MINUTE AND a.truck_no < b.truck_no),
contacts AS (
  SELECT truck_a, truck_b, ts, min(dist_m) AS dist_m FROM pairs WHERE dist_m < 200 GROUP BY ALL),
marked AS (
  SELECT *, lag(ts) OVER (PARTITION BY truck_a, truck_b ORDER BY ts) AS before FROM contacts),
numbered AS (
  SELECT *, sum(CASE WHEN before IS NULL OR ts - before > INTERVAL 10 MINUTE THEN 1 ELSE 0 END)
    OVER (PARTITION BY truck_a, truck_b ORDER BY ts) AS meeting
  FROM marked)
SELECT truck_a, truck_b, min(ts) AS first_ts, max(ts) AS last_ts, min(dist_m) AS min_dist_m
FROM numbered GROUP BY truck_a, truck_b, meeting
