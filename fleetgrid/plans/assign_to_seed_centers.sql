WITH pts AS MATERIALIZED (SELECT point_id, CAST(x AS DOUBLE) AS x, CAST(y AS DOUBLE) AS y FROM cluster_points WHERE x IS NOT NULL AND y IS NOT NULL),
c0 AS MATERIALIZED (SELECT cluster_id, x, y FROM seed_centers),
a1 AS MATERIALIZED (
  SELECT p.point_id, p.x, p.y,
         arg_min(c.cluster_id, struct_pack(d := pow(p.x - c.x, 2) + pow(p.y - c.y, 2), id := c.cluster_id)) AS cluster_id,
         min(pow(p.x - c.x, 2) + pow(p.y - c.y, 2)) AS d2
  FROM pts p CROSS JOIN c0 c GROUP BY p.point_id, p.x, p.y),
c1 AS MATERIALIZED (
  SELECT cluster_id, sum(x) / count(*) AS x, sum(y) / count(*) AS y, count(*) AS n, sum(d2) AS cost
  FROM a1 GROUP BY cluster_id)
SELECT point_id, cluster_id, d2 FROM a1
