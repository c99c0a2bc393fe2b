WITH f AS ({card_features})
SELECT src_partition, src_offset, transaction_id, card_id, 'new_geography' AS anomaly_kind, region,
       visited_before, least(1.0, 0.3 + 0.2 * visited_before) AS severity
FROM f WHERE first_visit AND visited_before >= 1
