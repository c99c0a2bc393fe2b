WITH d AS (SELECT DISTINCT ON (src_partition, src_offset) * FROM card_txns),
m AS (
  SELECT card_id, epoch_us("timestamp") // 1000 AS ts_ms,
         max(epoch_us("timestamp") // 1000) OVER (PARTITION BY card_id ORDER BY src_partition, src_offset
                                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM d
),
c AS (
  SELECT card_id, count(*) AS n_rows,
         count(*) FILTER (WHERE ts_ms < prior_max) AS n_late,
         max(prior_max - ts_ms) FILTER (WHERE ts_ms < prior_max) AS max_lateness_ms
  FROM m GROUP BY card_id
)
SELECT card_id, n_rows, n_late, max_lateness_ms, n_late / n_rows AS late_share FROM c WHERE n_late > 0
