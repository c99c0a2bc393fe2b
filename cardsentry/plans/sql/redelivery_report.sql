WITH d AS (SELECT DISTINCT ON (src_partition, src_offset) * FROM card_txns WHERE transaction_id IS NOT NULL)
SELECT transaction_id, count(*) AS deliveries,
       count(DISTINCT (card_id, "timestamp", location, amount_pln, remaining_limit_pln, merchant)) = 1 AS same_content,
       min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested
FROM d GROUP BY transaction_id HAVING count(*) >= 2
