SELECT u.alert_id, u.transaction_id, u.card_id, u.anomaly_kind
FROM ({first_copies}) u
WHERE NOT EXISTS (SELECT 1 FROM card_txns t WHERE t.transaction_id = u.transaction_id AND t.card_id = u.card_id)
