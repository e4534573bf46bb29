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
pos AS (
  SELECT DISTINCT plan_no, lon, lat,
         6378137.0 * radians(lon) AS x, 6378137.0 * ln(tan(pi() / 4 + radians(lat) / 2)) AS y
  FROM fixes WHERE lat IS NOT NULL AND lon IS NOT NULL AND ts IS NOT NULL),
rcells AS (
  SELECT DISTINCT road_id, cell_x, cell_y FROM (
    SELECT road_id, CASE WHEN max_lon = min_lon THEN 0 ELSE CAST(trunc((start_lon - min_lon) / ((max_lon - min_lon) / 10)) AS BIGINT) END AS cell_x, CASE WHEN max_lat = min_lat THEN 0 ELSE CAST(trunc((start_lat - min_lat) / ((max_lat - min_lat) / 10)) AS BIGINT) END AS cell_y FROM roads_v, ext
    UNION ALL
    SELECT road_id, CASE WHEN max_lon = min_lon THEN 0 ELSE CAST(trunc((end_lon - min_lon) / ((max_lon - min_lon) / 10)) AS BIGINT) END, CASE WHEN max_lat = min_lat THEN 0 ELSE CAST(trunc((end_lat - min_lat) / ((max_lat - min_lat) / 10)) AS BIGINT) END FROM roads_v, ext) c),
pcells AS (
  SELECT DISTINCT plan_no, CASE WHEN max_lon = min_lon THEN 0 ELSE CAST(trunc((lon - min_lon) / ((max_lon - min_lon) / 10)) AS BIGINT) END AS cell_x, CASE WHEN max_lat = min_lat THEN 0 ELSE CAST(trunc((lat - min_lat) / ((max_lat - min_lat) / 10)) AS BIGINT) END AS cell_y
  FROM pos, ext),
cands AS (
  SELECT DISTINCT plan_no, road_id FROM pcells JOIN rcells USING (cell_x, cell_y)),
scored AS (
  SELECT p.plan_no, p.lon, p.lat, r.road_id,
         sqrt(pow(p.x - r.ax - t * (r.bx - r.ax), 2) + pow(p.y - r.ay - t * (r.by - r.ay), 2)) AS d
  FROM pos p JOIN cands c ON c.plan_no = p.plan_no JOIN roads_v r ON r.road_id = c.road_id,
  LATERAL (SELECT CASE WHEN pow(r.bx - r.ax, 2) + pow(r.by - r.ay, 2) > 0
            THEN greatest(0.0, least(1.0, ((p.x - r.ax) * (r.bx - r.ax) + (p.y - r.ay) * (r.by - r.ay))
                                          / (pow(r.bx - r.ax, 2) + pow(r.by - r.ay, 2))))
            ELSE 0.0 END AS t) tt),
best AS (
  SELECT plan_no, lon, lat, arg_min(road_id, struct_pack(dmm := round(d, 3), rid := road_id)) AS road_id,
         arg_min(d, struct_pack(dmm := round(d, 3), rid := road_id)) AS dist_m
  FROM scored GROUP BY plan_no, lon, lat)
SELECT p.plan_no, coalesce(s.road_ids, []::BIGINT[]) AS road_ids
FROM (SELECT DISTINCT plan_no FROM pos) p LEFT JOIN (
  SELECT plan_no, list_sort(list(DISTINCT road_id)) AS road_ids FROM best WHERE road_id IS NOT NULL GROUP BY plan_no) s
USING (plan_no)
