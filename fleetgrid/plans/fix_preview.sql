SELECT CAST(row_number() OVER (ORDER BY received_at NULLS FIRST, plan_no NULLS FIRST, ts NULLS FIRST,
                               truck_no NULLS FIRST, lat NULLS FIRST, lon NULLS FIRST,
                               speed NULLS FIRST) AS INTEGER) AS pos,
       plan_no, truck_no, ts, lat, lon, speed, received_at
FROM fixes ORDER BY pos LIMIT 5
