SELECT home_region, count(*) AS cards, 100.0 * count(*) / (SELECT count(*) FROM card_fleet) AS pct
FROM card_fleet GROUP BY home_region
