SELECT plan_no, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_fixes,
       (epoch_us(max(ts)) - epoch_us(min(ts))) // 1000 AS dwell_ms
FROM fixes WHERE ts IS NOT NULL GROUP BY plan_no
