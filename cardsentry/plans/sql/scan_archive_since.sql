SELECT alert_id, card_id, anomaly_kind, severity, "timestamp", stored_at,
       "transaction".amount_pln AS tx_amount_pln, "transaction".merchant AS tx_merchant
FROM alert_archive
