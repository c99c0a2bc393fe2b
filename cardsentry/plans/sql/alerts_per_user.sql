SELECT user_id, count(*) AS n_alerts, count(DISTINCT card_id) AS n_cards, count(DISTINCT anomaly_kind) AS n_kinds,
       max(severity) AS max_severity, max("timestamp") AS last_raised
FROM ({first_copies}) GROUP BY user_id
