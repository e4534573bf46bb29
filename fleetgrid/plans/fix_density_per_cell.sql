WITH roads_v AS (
  SELECT road_id, start_lon, start_lat, end_lon, end_lat,
         6378137.0 * radians(start_lon) AS ax, 6378137.0 * ln(tan(pi() / 4 + radians(start_lat) / 2)) AS ay,
         6378137.0 * radians(end_lon) AS bx, 6378137.0 * ln(tan(pi() / 4 + radians(end_lat) / 2)) AS by
  FROM roads
  WHERE start_lon IS NOT NULL AND start_lat IS NOT NULL AND end_lon IS NOT NULL AND end_lat IS NOT NULL),
ext AS (
  SELECT min(least(start_lon, end_lon)) AS min_lon, min(least(start_lat, end_lat)) AS min_lat,
         max(greatest(start_lon, end_lon)) AS max_lon, max(greatest(start_lat, end_lat)) AS max_lat
  FROM roads_v)
SELECT CASE WHEN max_lon = min_lon THEN 0 ELSE CAST(trunc((lon - min_lon) / ((max_lon - min_lon) / 10)) AS BIGINT) END AS cell_x, CASE WHEN max_lat = min_lat THEN 0 ELSE CAST(trunc((lat - min_lat) / ((max_lat - min_lat) / 10)) AS BIGINT) END AS cell_y,
       count(*) AS n_fixes, count(DISTINCT plan_no) AS n_plans
FROM fixes f, ext WHERE lon IS NOT NULL AND lat IS NOT NULL GROUP BY ALL
