WITH f AS ({card_features})
SELECT src_partition, src_offset, transaction_id, card_id, 'large_amount' AS anomaly_kind,
       (amount_pln - mean_prev) / std_prev AS z,
       least(1.0, 0.3 + ((amount_pln - mean_prev) / std_prev - 3.0) / 40.0) AS severity
FROM f
WHERE n_prev >= 5 AND std_prev > 0 AND (amount_pln - mean_prev) / std_prev >= 3.0 AND amount_pln >= 100.0
