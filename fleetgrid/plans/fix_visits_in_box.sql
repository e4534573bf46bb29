WITH inside AS (
  SELECT plan_no, ts, lag(ts) OVER (PARTITION BY plan_no ORDER BY ts) AS before FROM fixes
  WHERE ts IS NOT NULL AND lon BETWEEN 113.40 AND 113.60 AND lat BETWEEN 34.70 AND 34.85),
numbered AS (
  SELECT plan_no, ts, sum(CASE WHEN before IS NULL OR ts - before > INTERVAL 10 MINUTE THEN 1 ELSE 0 END)
    OVER (PARTITION BY plan_no ORDER BY ts RANGE UNBOUNDED PRECEDING) AS visit_no
  FROM inside)
SELECT plan_no, CAST(visit_no AS BIGINT) AS visit_no, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_fixes,
       date_diff('millisecond', min(ts), max(ts)) AS dwell_ms
FROM numbered GROUP BY plan_no, visit_no
