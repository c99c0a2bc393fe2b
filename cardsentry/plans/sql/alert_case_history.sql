-- The last thirty rows of the card before each alerted transaction.
SELECT alert_id, position::INT AS position, src_partition, src_offset, "timestamp", amount_pln, merchant, location FROM (
  SELECT a.alert_id, t.*,
         row_number() OVER (PARTITION BY a.alert_id ORDER BY t.ts_ms DESC, t.src_offset DESC, t.src_partition DESC) AS position
  FROM ({first_copies}) a
  JOIN (SELECT DISTINCT ON (src_partition, src_offset) *, epoch_us("timestamp") // 1000 AS ts_ms FROM card_txns) t
    ON t.card_id = a.card_id AND t.ts_ms < epoch_us(a.transaction."timestamp") // 1000
) WHERE position <= 30
