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
scored AS (
  SELECT p.traj_id, p.seq, r.road_id,
         sqrt(pow(p.x - r.ax - t * (r.bx - r.ax), 2) + pow(p.y - r.ay - t * (r.by - r.ay), 2)) AS d
  FROM pts p CROSS JOIN roads_v r,
  LATERAL (SELECT CASE WHEN pow(r.bx - r.ax, 2) + pow(r.by - r.ay, 2) > 0
            THEN greatest(0.0, least(1.0, ((p.x - r.ax) * (r.bx - r.ax) + (p.y - r.ay) * (r.by - r.ay))
                                          / (pow(r.bx - r.ax, 2) + pow(r.by - r.ay, 2))))
            ELSE 0.0 END AS t) tt),
best AS (
  SELECT traj_id, seq, arg_min(road_id, struct_pack(dmm := round(d, 3), rid := road_id)) AS road_id,
         arg_min(d, struct_pack(dmm := round(d, 3), rid := road_id)) AS dist_m
  FROM scored GROUP BY traj_id, seq)
SELECT t.traj_id, coalesce(s.road_ids, []::BIGINT[]) AS road_ids
FROM trajectories t LEFT JOIN (
  SELECT traj_id, list(road_id ORDER BY seq) AS road_ids FROM best WHERE road_id IS NOT NULL GROUP BY traj_id) s
USING (traj_id)
