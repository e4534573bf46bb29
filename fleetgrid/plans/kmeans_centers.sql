WITH pts AS MATERIALIZED (SELECT point_id, CAST(x AS DOUBLE) AS x, CAST(y AS DOUBLE) AS y FROM cluster_points WHERE x IS NOT NULL AND y IS NOT NULL),
c0 AS MATERIALIZED (SELECT cluster_id, x, y FROM seed_centers),
a1 AS MATERIALIZED (
  SELECT p.point_id, p.x, p.y,
         arg_min(c.cluster_id, struct_pack(d := pow(p.x - c.x, 2) + pow(p.y - c.y, 2), id := c.cluster_id)) AS cluster_id,
         min(pow(p.x - c.x, 2) + pow(p.y - c.y, 2)) AS d2
  FROM pts p CROSS JOIN c0 c GROUP BY p.point_id, p.x, p.y),
c1 AS MATERIALIZED (
  SELECT cluster_id, sum(x) / count(*) AS x, sum(y) / count(*) AS y, count(*) AS n, sum(d2) AS cost
  FROM a1 GROUP BY cluster_id),
a2 AS MATERIALIZED (
  SELECT p.point_id, p.x, p.y,
         arg_min(c.cluster_id, struct_pack(d := pow(p.x - c.x, 2) + pow(p.y - c.y, 2), id := c.cluster_id)) AS cluster_id,
         min(pow(p.x - c.x, 2) + pow(p.y - c.y, 2)) AS d2
  FROM pts p CROSS JOIN c1 c GROUP BY p.point_id, p.x, p.y),
c2 AS MATERIALIZED (
  SELECT cluster_id, sum(x) / count(*) AS x, sum(y) / count(*) AS y, count(*) AS n, sum(d2) AS cost
  FROM a2 GROUP BY cluster_id),
a3 AS MATERIALIZED (
  SELECT p.point_id, p.x, p.y,
         arg_min(c.cluster_id, struct_pack(d := pow(p.x - c.x, 2) + pow(p.y - c.y, 2), id := c.cluster_id)) AS cluster_id,
         min(pow(p.x - c.x, 2) + pow(p.y - c.y, 2)) AS d2
  FROM pts p CROSS JOIN c2 c GROUP BY p.point_id, p.x, p.y),
c3 AS MATERIALIZED (
  SELECT cluster_id, sum(x) / count(*) AS x, sum(y) / count(*) AS y, count(*) AS n, sum(d2) AS cost
  FROM a3 GROUP BY cluster_id),
a4 AS MATERIALIZED (
  SELECT p.point_id, p.x, p.y,
         arg_min(c.cluster_id, struct_pack(d := pow(p.x - c.x, 2) + pow(p.y - c.y, 2), id := c.cluster_id)) AS cluster_id,
         min(pow(p.x - c.x, 2) + pow(p.y - c.y, 2)) AS d2
  FROM pts p CROSS JOIN c3 c GROUP BY p.point_id, p.x, p.y),
c4 AS MATERIALIZED (
  SELECT cluster_id, sum(x) / count(*) AS x, sum(y) / count(*) AS y, count(*) AS n, sum(d2) AS cost
  FROM a4 GROUP BY cluster_id),
a5 AS MATERIALIZED (
  SELECT p.point_id, p.x, p.y,
         arg_min(c.cluster_id, struct_pack(d := pow(p.x - c.x, 2) + pow(p.y - c.y, 2), id := c.cluster_id)) AS cluster_id,
         min(pow(p.x - c.x, 2) + pow(p.y - c.y, 2)) AS d2
  FROM pts p CROSS JOIN c4 c GROUP BY p.point_id, p.x, p.y),
c5 AS MATERIALIZED (
  SELECT cluster_id, sum(x) / count(*) AS x, sum(y) / count(*) AS y, count(*) AS n, sum(d2) AS cost
  FROM a5 GROUP BY cluster_id),
a6 AS MATERIALIZED (
  SELECT p.point_id, p.x, p.y,
         arg_min(c.cluster_id, struct_pack(d := pow(p.x - c.x, 2) + pow(p.y - c.y, 2), id := c.cluster_id)) AS cluster_id,
         min(pow(p.x - c.x, 2) + pow(p.y - c.y, 2)) AS d2
  FROM pts p CROSS JOIN c5 c GROUP BY p.point_id, p.x, p.y),
c6 AS MATERIALIZED (
  SELECT cluster_id, sum(x) / count(*) AS x, sum(y) / count(*) AS y, count(*) AS n, sum(d2) AS cost
  FROM a6 GROUP BY cluster_id),
a7 AS MATERIALIZED (
  SELECT p.point_id, p.x, p.y,
         arg_min(c.cluster_id, struct_pack(d := pow(p.x - c.x, 2) + pow(p.y - c.y, 2), id := c.cluster_id)) AS cluster_id,
         min(pow(p.x - c.x, 2) + pow(p.y - c.y, 2)) AS d2
  FROM pts p CROSS JOIN c6 c GROUP BY p.point_id, p.x, p.y),
c7 AS MATERIALIZED (
  SELECT cluster_id, sum(x) / count(*) AS x, sum(y) / count(*) AS y, count(*) AS n, sum(d2) AS cost
  FROM a7 GROUP BY cluster_id),
a8 AS MATERIALIZED (
  SELECT p.point_id, p.x, p.y,
         arg_min(c.cluster_id, struct_pack(d := pow(p.x - c.x, 2) + pow(p.y - c.y, 2), id := c.cluster_id)) AS cluster_id,
         min(pow(p.x - c.x, 2) + pow(p.y - c.y, 2)) AS d2
  FROM pts p CROSS JOIN c7 c GROUP BY p.point_id, p.x, p.y),
c8 AS MATERIALIZED (
  SELECT cluster_id, sum(x) / count(*) AS x, sum(y) / count(*) AS y, count(*) AS n, sum(d2) AS cost
  FROM a8 GROUP BY cluster_id),
a9 AS MATERIALIZED (
  SELECT p.point_id, p.x, p.y,
         arg_min(c.cluster_id, struct_pack(d := pow(p.x - c.x, 2) + pow(p.y - c.y, 2), id := c.cluster_id)) AS cluster_id,
         min(pow(p.x - c.x, 2) + pow(p.y - c.y, 2)) AS d2
  FROM pts p CROSS JOIN c8 c GROUP BY p.point_id, p.x, p.y),
c9 AS MATERIALIZED (
  SELECT cluster_id, sum(x) / count(*) AS x, sum(y) / count(*) AS y, count(*) AS n, sum(d2) AS cost
  FROM a9 GROUP BY cluster_id),
a10 AS MATERIALIZED (
  SELECT p.point_id, p.x, p.y,
         arg_min(c.cluster_id, struct_pack(d := pow(p.x - c.x, 2) + pow(p.y - c.y, 2), id := c.cluster_id)) AS cluster_id,
         min(pow(p.x - c.x, 2) + pow(p.y - c.y, 2)) AS d2
  FROM pts p CROSS JOIN c9 c GROUP BY p.point_id, p.x, p.y),
c10 AS MATERIALIZED (
  SELECT cluster_id, sum(x) / count(*) AS x, sum(y) / count(*) AS y, count(*) AS n, sum(d2) AS cost
  FROM a10 GROUP BY cluster_id),
a11 AS MATERIALIZED (
  SELECT p.point_id, p.x, p.y,
         arg_min(c.cluster_id, struct_pack(d := pow(p.x - c.x, 2) + pow(p.y - c.y, 2), id := c.cluster_id)) AS cluster_id,
         min(pow(p.x - c.x, 2) + pow(p.y - c.y, 2)) AS d2
  FROM pts p CROSS JOIN c10 c GROUP BY p.point_id, p.x, p.y),
c11 AS MATERIALIZED (
  SELECT cluster_id, sum(x) / count(*) AS x, sum(y) / count(*) AS y, count(*) AS n, sum(d2) AS cost
  FROM a11 GROUP BY cluster_id),
a12 AS MATERIALIZED (
  SELECT p.point_id, p.x, p.y,
         arg_min(c.cluster_id, struct_pack(d := pow(p.x - c.x, 2) + pow(p.y - c.y, 2), id := c.cluster_id)) AS cluster_id,
         min(pow(p.x - c.x, 2) + pow(p.y - c.y, 2)) AS d2
  FROM pts p CROSS JOIN c11 c GROUP BY p.point_id, p.x, p.y),
c12 AS MATERIALIZED (
  SELECT cluster_id, sum(x) / count(*) AS x, sum(y) / count(*) AS y, count(*) AS n, sum(d2) AS cost
  FROM a12 GROUP BY cluster_id),
a13 AS MATERIALIZED (
  SELECT p.point_id, p.x, p.y,
         arg_min(c.cluster_id, struct_pack(d := pow(p.x - c.x, 2) + pow(p.y - c.y, 2), id := c.cluster_id)) AS cluster_id,
         min(pow(p.x - c.x, 2) + pow(p.y - c.y, 2)) AS d2
  FROM pts p CROSS JOIN c12 c GROUP BY p.point_id, p.x, p.y),
c13 AS MATERIALIZED (
  SELECT cluster_id, sum(x) / count(*) AS x, sum(y) / count(*) AS y, count(*) AS n, sum(d2) AS cost
  FROM a13 GROUP BY cluster_id),
a14 AS MATERIALIZED (
  SELECT p.point_id, p.x, p.y,
         arg_min(c.cluster_id, struct_pack(d := pow(p.x - c.x, 2) + pow(p.y - c.y, 2), id := c.cluster_id)) AS cluster_id,
         min(pow(p.x - c.x, 2) + pow(p.y - c.y, 2)) AS d2
  FROM pts p CROSS JOIN c13 c GROUP BY p.point_id, p.x, p.y),
c14 AS MATERIALIZED (
  SELECT cluster_id, sum(x) / count(*) AS x, sum(y) / count(*) AS y, count(*) AS n, sum(d2) AS cost
  FROM a14 GROUP BY cluster_id),
a15 AS MATERIALIZED (
  SELECT p.point_id, p.x, p.y,
         arg_min(c.cluster_id, struct_pack(d := pow(p.x - c.x, 2) + pow(p.y - c.y, 2), id := c.cluster_id)) AS cluster_id,
         min(pow(p.x - c.x, 2) + pow(p.y - c.y, 2)) AS d2
  FROM pts p CROSS JOIN c14 c GROUP BY p.point_id, p.x, p.y),
c15 AS MATERIALIZED (
  SELECT cluster_id, sum(x) / count(*) AS x, sum(y) / count(*) AS y, count(*) AS n, sum(d2) AS cost
  FROM a15 GROUP BY cluster_id),
a16 AS MATERIALIZED (
  SELECT p.point_id, p.x, p.y,
         arg_min(c.cluster_id, struct_pack(d := pow(p.x - c.x, 2) + pow(p.y - c.y, 2), id := c.cluster_id)) AS cluster_id,
         min(pow(p.x - c.x, 2) + pow(p.y - c.y, 2)) AS d2
  FROM pts p CROSS JOIN c15 c GROUP BY p.point_id, p.x, p.y),
c16 AS MATERIALIZED (
  SELECT cluster_id, sum(x) / count(*) AS x, sum(y) / count(*) AS y, count(*) AS n, sum(d2) AS cost
  FROM a16 GROUP BY cluster_id),
a17 AS MATERIALIZED (
  SELECT p.point_id, p.x, p.y,
         arg_min(c.cluster_id, struct_pack(d := pow(p.x - c.x, 2) + pow(p.y - c.y, 2), id := c.cluster_id)) AS cluster_id,
         min(pow(p.x - c.x, 2) + pow(p.y - c.y, 2)) AS d2
  FROM pts p CROSS JOIN c16 c GROUP BY p.point_id, p.x, p.y),
c17 AS MATERIALIZED (
  SELECT cluster_id, sum(x) / count(*) AS x, sum(y) / count(*) AS y, count(*) AS n, sum(d2) AS cost
  FROM a17 GROUP BY cluster_id),
a18 AS MATERIALIZED (
  SELECT p.point_id, p.x, p.y,
         arg_min(c.cluster_id, struct_pack(d := pow(p.x - c.x, 2) + pow(p.y - c.y, 2), id := c.cluster_id)) AS cluster_id,
         min(pow(p.x - c.x, 2) + pow(p.y - c.y, 2)) AS d2
  FROM pts p CROSS JOIN c17 c GROUP BY p.point_id, p.x, p.y),
c18 AS MATERIALIZED (
  SELECT cluster_id, sum(x) / count(*) AS x, sum(y) / count(*) AS y, count(*) AS n, sum(d2) AS cost
  FROM a18 GROUP BY cluster_id),
a19 AS MATERIALIZED (
  SELECT p.point_id, p.x, p.y,
         arg_min(c.cluster_id, struct_pack(d := pow(p.x - c.x, 2) + pow(p.y - c.y, 2), id := c.cluster_id)) AS cluster_id,
         min(pow(p.x - c.x, 2) + pow(p.y - c.y, 2)) AS d2
  FROM pts p CROSS JOIN c18 c GROUP BY p.point_id, p.x, p.y),
c19 AS MATERIALIZED (
  SELECT cluster_id, sum(x) / count(*) AS x, sum(y) / count(*) AS y, count(*) AS n, sum(d2) AS cost
  FROM a19 GROUP BY cluster_id),
a20 AS MATERIALIZED (
  SELECT p.point_id, p.x, p.y,
         arg_min(c.cluster_id, struct_pack(d := pow(p.x - c.x, 2) + pow(p.y - c.y, 2), id := c.cluster_id)) AS cluster_id,
         min(pow(p.x - c.x, 2) + pow(p.y - c.y, 2)) AS d2
  FROM pts p CROSS JOIN c19 c GROUP BY p.point_id, p.x, p.y),
c20 AS MATERIALIZED (
  SELECT cluster_id, sum(x) / count(*) AS x, sum(y) / count(*) AS y, count(*) AS n, sum(d2) AS cost
  FROM a20 GROUP BY cluster_id)
SELECT cluster_id, x, y, n FROM c20
