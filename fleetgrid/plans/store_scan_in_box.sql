SELECT row_key, spatio_temporal.longitude AS lon, spatio_temporal.latitude AS lat,
       spatio_temporal."timestamp" AS ts
FROM fix_store
WHERE spatio_temporal.longitude BETWEEN 113.40 AND 113.60
  AND spatio_temporal.latitude BETWEEN 34.70 AND 34.85
