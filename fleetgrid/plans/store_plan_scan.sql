SELECT row_key, try_strptime(substr(row_key, 12), '%Y-%m-%d %H:%M:%S') AS ts,
       spatio_temporal.longitude AS lon, spatio_temporal.latitude AS lat, attribute.speed AS speed
FROM fix_store
WHERE starts_with(row_key, 'PL00000001_') AND length(row_key) = 30
  AND regexp_full_match(substr(row_key, 12), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
  AND try_strptime(substr(row_key, 12), '%Y-%m-%d %H:%M:%S') IS NOT NULL
  AND substr(row_key, 12) BETWEEN '2026-03-01 00:00:00' AND '2026-03-31 23:59:59'
