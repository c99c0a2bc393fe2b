WITH r AS ({card_order}),
x AS (SELECT *, amount_pln / (amount_pln + remaining_limit_pln) AS ratio FROM r WHERE amount_pln + remaining_limit_pln > 0)
SELECT src_partition, src_offset, transaction_id, card_id, 'limit_exhaustion' AS anomaly_kind, ratio,
       greatest(0.0, least(1.0, (ratio - 0.95) / 0.05)) AS severity
FROM x WHERE ratio >= 0.95 AND amount_pln >= 100.0
