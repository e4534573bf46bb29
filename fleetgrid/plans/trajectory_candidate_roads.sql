WITH roads_v AS (
  SELECT road_id, start_lon, start_lat, end_lon, end_lat,
         6378137.0 * radians(start_lon) AS ax, 6378137.0 * ln(tan(pi() / 4 + radians(start_lat) / 2)) AS ay,
         6378137.0 * radians(end_lon) AS bx, 6378137.0 * ln(tan(pi() / 4 + radians(end_lat) / 2)) AS by
  FROM roads
  WHERE start_lon IS NOT NULL AND start_lat IS NOT NULL AND end_lon IS NOT NULL AND end_lat IS NOT NULL),
ext AS (
  SELECT min(least(start_lon, end_lon)) AS min_lon, min(least(start_lat, end_lat)) AS min_lat,
         max(greatest(start_lon, end_lon)) AS max_lon, max(greatest(start_lat, end_lat)) AS max_lat
  FROM roads_v),
pts AS (
  SELECT traj_id, seq, p.lon AS lon, p.lat AS lat,
         6378137.0 * radians(p.lon) AS x, 6378137.0 * ln(tan(pi() / 4 + radians(p.lat) / 2)) AS y
  FROM (SELECT traj_id, CAST(generate_subscripts(points, 1) - 1 AS INTEGER) AS seq, unnest(points) AS p
        FROM trajectories) t
  WHERE p.lon IS NOT NULL AND p.lat IS NOT NULL),
rcells AS (
  SELECT DISTINCT road_id, cell_x, cell_y FROM (
    SELECT road_id, CASE WHEN max_lon = min_lon THEN 0 ELSE CAST(trunc((start_lon - min_lon) / ((max_lon - min_lon) / 10)) AS BIGINT) END AS cell_x, CASE WHEN max_lat = min_lat THEN 0 ELSE CAST(trunc((start_lat - min_lat) / ((max_lat - min_lat) / 10)) AS BIGINT) END AS cell_y FROM roads_v, ext
    UNION ALL
    SELECT road_id, CASE WHEN max_lon = min_lon THEN 0 ELSE CAST(trunc((end_lon - min_lon) / ((max_lon - min_lon) / 10)) AS BIGINT) END, CASE WHEN max_lat = min_lat THEN 0 ELSE CAST(trunc((end_lat - min_lat) / ((max_lat - min_lat) / 10)) AS BIGINT) END FROM roads_v, ext) c),
pcells AS (
  SELECT DISTINCT traj_id, CASE WHEN max_lon = min_lon THEN 0 ELSE CAST(trunc((lon - min_lon) / ((max_lon - min_lon) / 10)) AS BIGINT) END AS cell_x, CASE WHEN max_lat = min_lat THEN 0 ELSE CAST(trunc((lat - min_lat) / ((max_lat - min_lat) / 10)) AS BIGINT) END AS cell_y
  FROM pts, ext),
cands AS (
  SELECT DISTINCT traj_id, road_id FROM pcells JOIN rcells USING (cell_x, cell_y))
SELECT traj_id, road_id FROM cands
