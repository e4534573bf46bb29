SELECT plan_no, ts, CAST(sum(c) AS BIGINT) AS n_rows, count(*) AS n_versions
FROM (SELECT plan_no, ts, truck_no, lat, lon, speed, count(*) AS c
      FROM fixes WHERE ts IS NOT NULL GROUP BY plan_no, ts, truck_no, lat, lon, speed) v
GROUP BY plan_no, ts HAVING count(*) >= 2
