WITH u AS (SELECT "transaction".merchant AS merchant, card_id, anomaly_kind FROM ({first_copies})),
k AS (SELECT merchant, anomaly_kind, count(*) AS n FROM u GROUP BY ALL),
t AS (SELECT merchant, anomaly_kind AS top_kind,
             row_number() OVER (PARTITION BY merchant ORDER BY n DESC, anomaly_kind) AS rn FROM k)
SELECT u.merchant, count(*) AS n_alerts, count(DISTINCT u.card_id) AS n_cards, any_value(t.top_kind) AS top_kind
FROM u JOIN t ON u.merchant IS NOT DISTINCT FROM t.merchant AND t.rn = 1
GROUP BY u.merchant
