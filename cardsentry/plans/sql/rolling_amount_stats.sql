WITH r AS ({card_order}),
f AS (
  SELECT src_partition, src_offset, card_id, ts_ms, amount_pln,
         count(*) OVER w AS n_prev, list(amount_pln) OVER w AS prev
  FROM r
  WINDOW w AS (PARTITION BY card_id ORDER BY ts_ms, src_offset, src_partition ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
),
m AS (
  SELECT *, CASE WHEN len(prev) > 0 THEN list_reduce(list_prepend(0.0::DOUBLE, prev), lambda a, x: a + x) / len(prev) END AS mean_prev
  FROM f
)
SELECT src_partition, src_offset, card_id, ts_ms, amount_pln, CAST(n_prev AS INTEGER) AS n_prev, mean_prev,
       CASE WHEN len(prev) = 0 THEN NULL
            WHEN list_min(prev) = list_max(prev) THEN 0.0
            ELSE sqrt(list_reduce(list_prepend(0.0::DOUBLE, list_transform(prev, lambda x: (x - mean_prev) * (x - mean_prev))),
                                  lambda a, x: a + x) / len(prev))
       END AS std_prev
FROM m
