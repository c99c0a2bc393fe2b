SELECT CAST(row_number() OVER (ORDER BY card_id, user_id, typical_amount_pln, limit_pln) AS INTEGER) AS position,
       card_id, user_id, typical_amount_pln, limit_pln, home_region, current_region, visited_regions
FROM card_fleet ORDER BY card_id, user_id, typical_amount_pln, limit_pln LIMIT 10
