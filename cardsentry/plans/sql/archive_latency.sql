WITH d AS (SELECT anomaly_kind, (epoch_us(stored_at) - epoch_us("timestamp")) / 1e6 AS delay_s FROM ({first_copies}))
SELECT anomaly_kind, count(*) AS n, avg(delay_s) AS mean_delay_s, max(delay_s) AS max_delay_s,
       count(*) FILTER (WHERE delay_s > 600) AS backlog
FROM d GROUP BY anomaly_kind
