WITH r AS ({card_order}),
n(region) AS (VALUES ('POLAND'), ('WESTERN_EUROPE'), ('NORTH_AMERICA'), ('EAST_ASIA'), ('UNKNOWN')),
c AS (SELECT region, count(*) AS n_tx, count(DISTINCT card_id) AS n_cards FROM r GROUP BY region),
t AS (SELECT count(*) AS total FROM r)
SELECT n.region, coalesce(c.n_tx, 0) AS n_tx, coalesce(c.n_cards, 0) AS n_cards,
       CASE WHEN t.total > 0 THEN coalesce(c.n_tx, 0) / t.total ELSE 0.0 END AS share
FROM n CROSS JOIN t LEFT JOIN c USING (region)
