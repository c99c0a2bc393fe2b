SELECT CAST(row_number() OVER (ORDER BY stored_at DESC, alert_id) AS INTEGER) AS position,
       alert_id, card_id, anomaly_kind, severity, stored_at
FROM alert_archive ORDER BY stored_at DESC, alert_id LIMIT 200
