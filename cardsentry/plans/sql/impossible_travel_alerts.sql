WITH f AS ({card_features})
SELECT src_partition, src_offset, transaction_id, card_id, 'impossible_travel' AS anomaly_kind, km, kmh,
       greatest(0.0, least(1.0, (log10(kmh) - log10(900.0)) / (log10(200000.0) - log10(900.0)))) AS severity
FROM f
WHERE delta_ms >= 60000 AND km >= 300.0 AND kmh > 900.0 AND NOT (first_visit AND visited_before >= 1)
