WITH f AS ({card_features})
SELECT src_partition, src_offset, transaction_id, card_id, 'high_frequency' AS anomaly_kind,
       count_60s, least(1.0, (count_60s - 10) / 10.0) AS severity
FROM f WHERE count_60s > 10
