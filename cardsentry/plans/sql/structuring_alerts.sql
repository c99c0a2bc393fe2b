WITH r AS ({card_order}),
x AS (
  SELECT *, CASE WHEN 500.0 - amount_pln > 0 AND 500.0 - amount_pln <= 50.0 THEN 500.0
                 WHEN 1000.0 - amount_pln > 0 AND 1000.0 - amount_pln <= 50.0 THEN 1000.0
                 WHEN 5000.0 - amount_pln > 0 AND 5000.0 - amount_pln <= 50.0 THEN 5000.0 END AS threshold
  FROM r
)
SELECT src_partition, src_offset, transaction_id, card_id, 'structuring' AS anomaly_kind, threshold,
       least(1.0, 1.0 - (threshold - amount_pln) / 50.0) AS severity
FROM x WHERE threshold IS NOT NULL
