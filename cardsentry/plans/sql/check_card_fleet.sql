WITH p AS (SELECT *, row_number() OVER () AS "row" FROM card_fleet),
d AS (SELECT card_id, count(*) AS copies FROM card_fleet GROUP BY card_id),
x AS (
  SELECT p."row", p.card_id,
         [CASE WHEN length(p.card_id) = 0 THEN 'empty_card_id' END,
          CASE WHEN length(p.user_id) = 0 THEN 'empty_user_id' END,
          CASE WHEN p.typical_amount_pln <= 0 THEN 'typical_not_positive' END,
          CASE WHEN p.limit_pln < 1000 OR p.limit_pln > 20000 THEN 'limit_out_of_range' END,
          CASE WHEN p.last_location.lat < -90 OR p.last_location.lat > 90
                 OR p.last_location.lon < -180 OR p.last_location.lon > 180 THEN 'bad_location' END,
          CASE WHEN d.copies > 1 THEN 'duplicate_card_id' END] AS checks
  FROM p JOIN d USING (card_id)
)
SELECT CAST("row" AS BIGINT) AS "row", card_id, c AS "check" FROM (SELECT "row", card_id, unnest(checks) AS c FROM x) WHERE c IS NOT NULL
