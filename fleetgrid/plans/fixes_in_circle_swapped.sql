SELECT * FROM (
  SELECT *, 2 * 6370996.81 * asin(sqrt((
           pow(sin((radians(lon) - radians(113.55)) / 2), 2)
           + cos(radians(113.55)) * cos(radians(lon)) * pow(sin((radians(lat) - radians(34.80)) / 2), 2)))) AS dist_m
  FROM fixes WHERE lon IS NOT NULL AND lat IS NOT NULL) t
WHERE dist_m < 3000
