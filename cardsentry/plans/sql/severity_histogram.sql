WITH b AS (SELECT CAST(range AS INTEGER) AS bin FROM range(5)),
t AS (SELECT count(*) AS total FROM alert_archive),
c AS (SELECT CAST(greatest(0, least(4, floor(severity * 5))) AS INTEGER) AS bin, count(*) AS n FROM alert_archive GROUP BY 1)
SELECT b.bin, b.bin / 5.0 AS lower, coalesce(c.n, 0) AS count,
       CASE WHEN t.total > 0 THEN 100.0 * coalesce(c.n, 0) / t.total ELSE 0.0 END AS pct
FROM b CROSS JOIN t LEFT JOIN c USING (bin)
