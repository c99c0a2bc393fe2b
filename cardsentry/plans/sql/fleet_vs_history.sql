WITH p AS (SELECT card_id, typical_amount_pln, home_region, row_number() OVER () AS pos FROM card_fleet),
f AS (SELECT card_id, arg_min(typical_amount_pln, pos) AS f_typ, arg_min(home_region, pos) AS f_home FROM p GROUP BY card_id),
h AS (SELECT card_id, n_tx, typical_amount_pln AS h_typ, home_region AS h_home FROM ({card_profiles}))
SELECT coalesce(f.card_id, h.card_id) AS card_id, f.card_id IS NOT NULL AS in_fleet, h.card_id IS NOT NULL AS in_history,
       coalesce(h.n_tx, 0) AS n_tx,
       CASE WHEN f.f_typ <> 0 THEN h.h_typ / f.f_typ END AS typical_ratio,
       f.f_home = h.h_home AS home_matches
FROM f FULL OUTER JOIN h ON f.card_id = h.card_id
