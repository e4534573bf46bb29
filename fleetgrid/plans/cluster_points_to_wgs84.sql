SELECT point_id, x, y,
       CASE WHEN x IS NOT NULL AND y IS NOT NULL THEN degrees(x / 6378137.0) END AS lon,
       CASE WHEN x IS NOT NULL AND y IS NOT NULL THEN degrees(2 * atan(exp(y / 6378137.0)) - pi() / 2) END AS lat
FROM cluster_points
