WITH c AS (SELECT card_id, count(*) AS count FROM alert_archive GROUP BY card_id)
SELECT CAST(row_number() OVER (ORDER BY count DESC, card_id) AS INTEGER) AS rank, card_id, count
FROM c ORDER BY count DESC, card_id LIMIT 5
