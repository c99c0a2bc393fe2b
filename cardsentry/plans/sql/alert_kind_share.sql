WITH k(position, anomaly_kind) AS (VALUES (1, 'large_amount'), (2, 'impossible_travel'), (3, 'high_frequency'),
                                          (4, 'new_geography'), (5, 'limit_exhaustion'), (6, 'structuring')),
t AS (SELECT count(*) AS total FROM alert_archive),
c AS (SELECT anomaly_kind, count(*) AS n FROM alert_archive GROUP BY anomaly_kind)
SELECT CAST(k.position AS INTEGER) AS position, k.anomaly_kind, coalesce(c.n, 0) AS count, t.total,
       CASE WHEN t.total > 0 THEN 100.0 * coalesce(c.n, 0) / t.total ELSE 0.0 END AS pct
FROM k CROSS JOIN t LEFT JOIN c USING (anomaly_kind)
