WITH f AS ({card_features}),
la AS ({large_amount_alerts}), hf AS ({high_frequency_alerts}), le AS ({limit_exhaustion_alerts}),
st AS ({structuring_alerts}), ng AS ({new_geography_alerts}), it AS ({impossible_travel_alerts}),
hits AS (
  SELECT src_partition, src_offset, anomaly_kind, severity FROM la
  UNION ALL SELECT src_partition, src_offset, anomaly_kind, severity FROM hf
  UNION ALL SELECT src_partition, src_offset, anomaly_kind, severity FROM le
  UNION ALL SELECT src_partition, src_offset, anomaly_kind, severity FROM st
  UNION ALL SELECT src_partition, src_offset, anomaly_kind, severity FROM ng
  UNION ALL SELECT src_partition, src_offset, anomaly_kind, severity FROM it
)
SELECT h.src_partition, h.src_offset, f.transaction_id, f.card_id, f.user_id, h.anomaly_kind, h.severity
FROM hits h JOIN f USING (src_partition, src_offset)
