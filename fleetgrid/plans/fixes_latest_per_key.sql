SELECT plan_no, truck_no, ts, lat, lon, speed, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY plan_no, ts
                               ORDER BY received_at DESC, truck_no DESC NULLS LAST, lat DESC NULLS LAST,
                                        lon DESC NULLS LAST, speed DESC NULLS LAST) AS rn
  FROM fixes WHERE ts IS NOT NULL) t
WHERE rn = 1
