WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY plan_no, ts
                                 ORDER BY received_at DESC, truck_no DESC NULLS LAST, lat DESC NULLS LAST,
                                          lon DESC NULLS LAST, speed DESC NULLS LAST) AS rn
    FROM fixes WHERE ts IS NOT NULL) t
  WHERE rn = 1),
incoming AS (
  SELECT plan_no || '_' || strftime(ts, '%Y-%m-%d %H:%M:%S') AS row_key,
         struct_pack(longitude := lon, latitude := lat, "timestamp" := ts) AS spatio_temporal,
         struct_pack(speed := speed) AS attribute,
         struct_pack(plan_no := plan_no, truck_no := truck_no) AS others
  FROM latest)
SELECT * FROM incoming
UNION ALL
SELECT s.* FROM fix_store s ANTI JOIN incoming i ON s.row_key = i.row_key
