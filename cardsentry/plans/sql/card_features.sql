-- Every history feature of every distinct card_txns row, in card order.
WITH ra AS ({rolling_amount_stats}),
tc AS ({trailing_minute_count}),
ph AS ({previous_hop}),
rh AS ({region_history}),
r AS ({card_order})
SELECT r.src_partition, r.src_offset, r.transaction_id, r.card_id, r.user_id, r.amount_pln,
       r.remaining_limit_pln, r.injected_anomaly,
       ra.n_prev, ra.mean_prev, ra.std_prev, tc.count_60s, ph.delta_ms, ph.km, ph.kmh,
       rh.region, rh.first_visit, rh.visited_before
FROM r
JOIN ra USING (src_partition, src_offset)
JOIN tc USING (src_partition, src_offset)
JOIN ph USING (src_partition, src_offset)
JOIN rh USING (src_partition, src_offset)
