-- Cells with a Getis-Ord Gi* score of at least 1.96.
WITH c AS (SELECT floor(latitude * 256)::BIGINT AS a, floor(longitude * 256)::BIGINT AS b,
             count(DISTINCT id) AS x
           FROM incidents WHERE isfinite(latitude) AND isfinite(longitude) GROUP BY ALL),
  t AS (SELECT count(*) AS n, avg(x) AS m, stddev_pop(x) AS s FROM c),
  l AS (SELECT c.a, c.b, c.x, sum(o.x)::BIGINT AS l, count(*) AS w FROM c
        JOIN c o ON o.a BETWEEN c.a - 1 AND c.a + 1 AND o.b BETWEEN c.b - 1 AND c.b + 1 GROUP BY ALL),
  z AS (SELECT a, b, x, l, CASE WHEN n > 1 AND s > 0 AND n > w
               THEN (l - m * w) / (s * sqrt((n * w - w * w) / (n - 1))) END AS z FROM l, t)
SELECT a AS cell_lat, b AS cell_lon, x AS incidents, l AS nearby, z FROM z WHERE z >= 1.96
