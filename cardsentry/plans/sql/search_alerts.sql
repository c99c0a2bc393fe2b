SELECT alert_id, card_id, anomaly_kind, severity, "transaction".merchant AS merchant, description, stored_at
FROM alert_archive WHERE severity >= 0
