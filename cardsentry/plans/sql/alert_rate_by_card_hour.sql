-- Alerts of each card and hour, and the card's alerts per clock hour before it.
WITH tx AS (
  SELECT DISTINCT ON (src_partition, src_offset) src_partition, src_offset, card_id, date_trunc('hour', "timestamp") AS hour FROM card_txns
), hits AS (
  SELECT src_partition, src_offset, count(*) AS n FROM ({detect_all_alerts}) GROUP BY ALL
), hours AS (
  SELECT card_id, hour, coalesce(sum(n), 0)::BIGINT AS n_alerts, count(*) AS n_tx FROM tx LEFT JOIN hits USING (src_partition, src_offset) GROUP BY ALL
), rated AS (
  SELECT *, sum(n_alerts) OVER (PARTITION BY card_id ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            / nullif(epoch(hour - min(hour) OVER (PARTITION BY card_id)) / 3600, 0) AS earlier_rate
  FROM hours
)
SELECT card_id, hour, n_alerts, n_tx, earlier_rate::DOUBLE AS earlier_rate FROM rated WHERE n_alerts > 0
