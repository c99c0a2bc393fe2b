WITH p AS (SELECT card_id, home_region, row_number() OVER () AS pos FROM card_fleet),
f AS (SELECT card_id, arg_min(home_region, pos) AS home_region FROM p GROUP BY card_id)
SELECT coalesce(f.home_region, 'NOT_IN_FLEET') AS home_region, u.anomaly_kind, count(*) AS n_alerts,
       count(DISTINCT u.card_id) AS n_cards, avg(u.severity) AS mean_severity
FROM ({first_copies}) u LEFT JOIN f USING (card_id)
GROUP BY 1, 2
