WITH k(anomaly_kind) AS (VALUES ('large_amount'), ('impossible_travel'), ('high_frequency'), ('new_geography'),
                                ('limit_exhaustion'), ('structuring')),
b(band) AS (VALUES ('high'), ('medium'), ('low')),
c AS (SELECT anomaly_kind, CASE WHEN severity >= 0.8 THEN 'high' WHEN severity >= 0.5 THEN 'medium' ELSE 'low' END AS band,
             count(*) AS n FROM alert_archive GROUP BY ALL),
x AS (SELECT k.anomaly_kind, b.band, coalesce(c.n, 0) AS count FROM k CROSS JOIN b LEFT JOIN c USING (anomaly_kind, band))
SELECT anomaly_kind, band, count,
       CASE WHEN sum(count) OVER (PARTITION BY anomaly_kind) > 0
            THEN 100.0 * count / sum(count) OVER (PARTITION BY anomaly_kind) ELSE 0.0 END AS pct_of_kind
FROM x
