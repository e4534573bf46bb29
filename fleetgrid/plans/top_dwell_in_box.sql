WITH spans AS (
  SELECT plan_no, (epoch_us(max(ts)) - epoch_us(min(ts))) // 1000 AS dwell_ms
  FROM fixes
  WHERE lon >= 113.40 AND lon <= 113.60 AND lat >= 34.70 AND lat <= 34.85 AND ts IS NOT NULL
  GROUP BY plan_no)
SELECT plan_no, dwell_ms, CAST(row_number() OVER (ORDER BY dwell_ms DESC, plan_no) AS INTEGER) AS rank
FROM spans ORDER BY dwell_ms DESC, plan_no LIMIT 10
