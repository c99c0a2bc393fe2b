WITH r AS ({card_order})
SELECT a.src_partition, a.src_offset, a.card_id, a.ts_ms,
       (SELECT count(*) FROM r b
         WHERE b.card_id = a.card_id AND b.ts_ms BETWEEN a.ts_ms - 60000 AND a.ts_ms
           AND (b.ts_ms < a.ts_ms OR b.src_offset < a.src_offset
                OR (b.src_offset = a.src_offset AND b.src_partition <= a.src_partition))) AS count_60s
FROM r a
