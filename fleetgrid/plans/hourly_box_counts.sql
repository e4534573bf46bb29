SELECT date_trunc('hour', ts) AS window_start, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
       count(*) AS n_fixes, count(DISTINCT plan_no) AS n_plans
FROM fixes
WHERE ts IS NOT NULL AND lon >= 113.40 AND lon <= 113.60 AND lat >= 34.70 AND lat <= 34.85
GROUP BY 1, 2
