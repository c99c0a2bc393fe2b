WITH t AS (
  SELECT src_partition, src_offset, transaction_id, card_id,
         CASE injected_anomaly
           WHEN 'large_amount' THEN 'ANOMALY:Large amount'
           WHEN 'impossible_travel' THEN 'ANOMALY:Impossible travel'
           WHEN 'high_frequency' THEN 'ANOMALY:High frequency'
           WHEN 'new_geography' THEN 'ANOMALY:New geography'
           WHEN 'limit_exhaustion' THEN 'ANOMALY:Limit exhaustion'
           WHEN 'structuring' THEN 'ANOMALY:Structuring'
           ELSE CASE WHEN amount_pln <= 0 OR remaining_limit_pln < 0
                       OR location.lat < -90 OR location.lat > 90
                       OR location.lon < -180 OR location.lon > 180
                       OR length(card_id) = 0
                       OR user_id IS NULL OR length(user_id) = 0
                       OR merchant IS NULL OR length(merchant) = 0
                     THEN 'INVALID' ELSE 'OK' END
         END AS tag
  FROM card_txns
)
SELECT * FROM t WHERE tag <> 'OK'
