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
fx AS (
  SELECT row_number() OVER () AS rid, *,
         6378137.0 * radians(lon) AS x, 6378137.0 * ln(tan(pi() / 4 + radians(lat) / 2)) AS y
  FROM fixes
  WHERE ts IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND abs(lat) < 90
    AND NOT (lat = 0 AND lon = 0) AND speed >= 0),
scored AS (
  SELECT p.rid, r.road_id,
         sqrt(pow(p.x - r.ax - t * (r.bx - r.ax), 2) + pow(p.y - r.ay - t * (r.by - r.ay), 2)) AS d
  FROM fx p CROSS JOIN roads_v r,
  LATERAL (SELECT CASE WHEN pow(r.bx - r.ax, 2) + pow(r.by - r.ay, 2) > 0
            THEN greatest(0.0, least(1.0, ((p.x - r.ax) * (r.bx - r.ax) + (p.y - r.ay) * (r.by - r.ay))
                                          / (pow(r.bx - r.ax, 2) + pow(r.by - r.ay, 2))))
            ELSE 0.0 END AS t) tt),
best AS (
  SELECT rid, arg_min(road_id, struct_pack(dmm := round(d, 3), rid := road_id)) AS road_id,
         arg_min(d, struct_pack(dmm := round(d, 3), rid := road_id)) AS dist_m
  FROM scored GROUP BY rid)
SELECT b.road_id, CAST(hour(fx.ts) AS INTEGER) AS hour, count(*) AS n_fixes,
       quantile_cont(speed, 0.5) AS median_speed, quantile_cont(speed, 0.9) AS p90_speed
FROM fx JOIN best b USING (rid) WHERE b.road_id IS NOT NULL GROUP BY b.road_id, hour(fx.ts)
