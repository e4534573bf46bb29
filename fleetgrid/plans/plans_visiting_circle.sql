SELECT plan_no, count(*) AS n_inside, min(ts) AS first_ts, max(ts) AS last_ts
FROM fixes
WHERE lon IS NOT NULL AND lat IS NOT NULL
  AND 2 * 6370996.81 * asin(sqrt((
        pow(sin((radians(lat) - radians(34.80)) / 2), 2)
        + cos(radians(34.80)) * cos(radians(lat)) * pow(sin((radians(lon) - radians(113.55)) / 2), 2)))) < 3000
GROUP BY plan_no
