-- Distinct rows of card_txns with epoch-millisecond time and region (first box by priority).
SELECT d.*,
       epoch_us(d."timestamp") // 1000 AS ts_ms,
       d.location.lat AS lat,
       d.location.lon AS lon,
       coalesce((SELECT b.region FROM region_boxes b
                  WHERE d.location.lat BETWEEN b.lat_min AND b.lat_max
                    AND d.location.lon BETWEEN b.lon_min AND b.lon_max
                  ORDER BY b.priority LIMIT 1), 'UNKNOWN') AS region
FROM (SELECT DISTINCT ON (src_partition, src_offset) * FROM card_txns) d
