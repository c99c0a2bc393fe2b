WITH c AS (
  SELECT src_partition, src_offset, card_id,
         list_filter([
           CASE WHEN amount_pln <= 0 THEN 'amount_not_positive' END,
           CASE WHEN remaining_limit_pln < 0 THEN 'negative_limit' END,
           CASE WHEN location.lat < -90 OR location.lat > 90 THEN 'lat_out_of_range' END,
           CASE WHEN location.lon < -180 OR location.lon > 180 THEN 'lon_out_of_range' END,
           CASE WHEN length(card_id) = 0 THEN 'empty_card' END
         ], lambda x: x IS NOT NULL) AS issues
  FROM card_txns
)
SELECT * FROM c WHERE len(issues) > 0
