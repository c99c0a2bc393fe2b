WITH s AS (SELECT typical_amount_pln AS t, row_number() OVER (ORDER BY typical_amount_pln) - 1 AS i FROM card_fleet),
n AS (SELECT count(*) AS n FROM card_fleet)
SELECT n.n, min(f.typical_amount_pln) AS typical_min, max(f.typical_amount_pln) AS typical_max,
       avg(f.typical_amount_pln) AS typical_mean,
       (SELECT t FROM s WHERE i = floor(0.5 * n.n)) AS typical_p50,
       (SELECT t FROM s WHERE i = floor(0.9 * n.n)) AS typical_p90,
       min(f.limit_pln) AS limit_min, max(f.limit_pln) AS limit_max, avg(f.limit_pln) AS limit_mean
FROM card_fleet f, n GROUP BY n.n
