WITH s AS (SELECT anomaly_kind, count(*) AS count, avg(severity) AS mean_severity, max(severity) AS max_severity
           FROM alert_archive GROUP BY anomaly_kind)
SELECT *, CAST(row_number() OVER (ORDER BY count DESC, anomaly_kind) AS INTEGER) AS rank FROM s
