SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, anomaly_kind, count(*) AS n_alerts,
       count(DISTINCT card_id) AS n_cards, avg(severity) AS mean_severity
FROM ({first_copies}) GROUP BY 1, 2
