WITH p AS (
  SELECT DISTINCT plan_no, ts, lat, lon FROM fixes
  WHERE ts IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)),
h AS (
  SELECT plan_no, lon, lat,
         lag(lon) OVER (PARTITION BY plan_no ORDER BY ts, lon, lat) AS plon,
         lag(lat) OVER (PARTITION BY plan_no ORDER BY ts, lon, lat) AS plat
  FROM p)
SELECT plan_no, count(*) AS n_points,
       coalesce(sum(2 * 6370996.81 * asin(sqrt(
         pow(sin((radians(lat) - radians(plat)) / 2), 2)
         + cos(radians(plat)) * cos(radians(lat)) * pow(sin((radians(lon) - radians(plon)) / 2), 2)))), 0.0) AS path_m
FROM h GROUP BY plan_no
