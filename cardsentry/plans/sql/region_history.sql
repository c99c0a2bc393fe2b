WITH r AS ({card_order}),
firsts AS (
  SELECT card_id, region, min((ts_ms, src_offset, src_partition)) AS k
  FROM r WHERE region <> 'UNKNOWN' GROUP BY card_id, region
)
SELECT a.src_partition, a.src_offset, a.card_id, a.region,
       (a.region <> 'UNKNOWN' AND f.k = (a.ts_ms, a.src_offset, a.src_partition)) AS first_visit,
       CAST((SELECT count(*) FROM firsts g WHERE g.card_id = a.card_id AND g.k < (a.ts_ms, a.src_offset, a.src_partition)) AS INTEGER) AS visited_before
FROM r a LEFT JOIN firsts f ON f.card_id = a.card_id AND f.region = a.region
