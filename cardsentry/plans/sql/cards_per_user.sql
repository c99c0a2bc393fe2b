WITH p AS (SELECT card_id, user_id, row_number() OVER () AS pos FROM card_fleet),
c AS (SELECT card_id, arg_min(user_id, pos) AS user_id FROM p GROUP BY card_id),
u AS (SELECT user_id, count(*) AS n FROM c WHERE length(user_id) > 0 GROUP BY user_id)
SELECT (SELECT count(*) FROM c) AS cards,
       (SELECT count(*) FROM u) AS users,
       (SELECT count(*) FROM u WHERE n = 1) AS users_one_card,
       (SELECT count(*) FROM u WHERE n = 2) AS users_two_cards,
       CASE WHEN (SELECT count(*) FROM u) > 0 THEN (SELECT sum(n) FROM u) / (SELECT count(*) FROM u) END AS cards_per_user
