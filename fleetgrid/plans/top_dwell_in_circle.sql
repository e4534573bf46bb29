WITH inside AS (
  SELECT plan_no, ts FROM fixes
  WHERE lon IS NOT NULL AND lat IS NOT NULL AND ts IS NOT NULL
    AND 2 * 6370996.81 * asin(sqrt((
          pow(sin((radians(lat) - radians(34.80)) / 2), 2)
          + cos(radians(34.80)) * cos(radians(lat)) * pow(sin((radians(lon) - radians(113.55)) / 2), 2)))) < 3000),
spans AS (
  SELECT plan_no, (epoch_us(max(ts)) - epoch_us(min(ts))) // 1000 AS dwell_ms FROM inside GROUP BY plan_no)
SELECT plan_no, dwell_ms, CAST(row_number() OVER (ORDER BY dwell_ms DESC, plan_no) AS INTEGER) AS rank
FROM spans ORDER BY dwell_ms DESC, plan_no LIMIT 10
