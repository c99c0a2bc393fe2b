WITH r AS ({card_order}),
p AS (
  SELECT *, lag(ts_ms) OVER w AS pts, lag(lat) OVER w AS plat, lag(lon) OVER w AS plon
  FROM r WINDOW w AS (PARTITION BY card_id ORDER BY ts_ms, src_offset, src_partition)
),
h AS (
  SELECT *, ts_ms - pts AS delta_ms,
         pow(sin(radians(lat - plat) / 2), 2) + cos(radians(plat)) * cos(radians(lat)) * pow(sin(radians(lon - plon) / 2), 2) AS hh
  FROM p
)
SELECT src_partition, src_offset, card_id, delta_ms,
       2 * 6371.0 * asin(sqrt(CASE WHEN hh > 1 THEN 1.0 ELSE hh END)) AS km,
       CASE WHEN delta_ms > 0 THEN 2 * 6371.0 * asin(sqrt(CASE WHEN hh > 1 THEN 1.0 ELSE hh END)) / (delta_ms / 3600000.0) END AS kmh
FROM h
