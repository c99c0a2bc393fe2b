SELECT alert_id, card_id, anomaly_kind, severity, "timestamp", stored_at, copies FROM ({first_copies})
