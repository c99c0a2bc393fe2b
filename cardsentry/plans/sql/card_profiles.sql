WITH r AS ({card_order})
SELECT card_id,
       arg_max(user_id, (ts_ms, src_offset, src_partition)) FILTER (WHERE user_id IS NOT NULL) AS user_id,
       count(*) AS n_tx,
       median(amount_pln) AS typical_amount_pln,
       arg_max(remaining_limit_pln, (ts_ms, src_offset, src_partition)) AS latest_remaining_pln,
       arg_max(location, (ts_ms, src_offset, src_partition)) AS last_location,
       coalesce(arg_min(region, (ts_ms, src_offset, src_partition)) FILTER (WHERE region <> 'UNKNOWN'), 'UNKNOWN') AS home_region,
       arg_max(region, (ts_ms, src_offset, src_partition)) AS current_region,
       coalesce(list_sort(list_distinct(list(region) FILTER (WHERE region <> 'UNKNOWN'))), []) AS visited_regions
FROM r GROUP BY card_id
