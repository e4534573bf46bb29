SELECT traj_id, seq, p.lon AS lon, p.lat AS lat
FROM (SELECT traj_id, CAST(generate_subscripts(points, 1) - 1 AS INTEGER) AS seq, unnest(points) AS p
      FROM trajectories) t
