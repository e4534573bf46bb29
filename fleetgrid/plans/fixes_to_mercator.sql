SELECT *,
  CASE WHEN abs(lat) < 90 THEN 6378137.0 * radians(lon) END AS x,
  CASE WHEN abs(lat) < 90 AND lon IS NOT NULL THEN 6378137.0 * ln(tan(pi() / 4 + radians(lat) / 2)) END AS y
FROM fixes
