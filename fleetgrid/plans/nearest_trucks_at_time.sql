WITH latest AS (
  SELECT truck_no, ts, lat, lon FROM fixes
  WHERE received_at <= TIMESTAMP '2026-03-16 12:00:00'
    AND ts BETWEEN TIMESTAMP '2026-03-15 12:00:00' AND TIMESTAMP '2026-03-16 12:00:00'
    AND truck_no IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)
  QUALIFY row_number() OVER (PARTITION BY truck_no ORDER BY ts DESC, received_at DESC, lat DESC, lon DESC) = 1),
away AS (
  SELECT *, 2 * 6370996.81 * asin(sqrt(
           pow(sin((radians(lat) - radians(34.80)) / 2), 2)
           + cos(radians(34.80)) * cos(radians(lat)) * pow(sin((radians(lon) - radians(113.55)) / 2), 2))) AS dist_m
  FROM latest)
SELECT CAST(row_number() OVER (ORDER BY dist_m, truck_no) AS INTEGER) AS rank, truck_no, ts, lat, lon, dist_m
FROM away QUALIFY rank <= 10
