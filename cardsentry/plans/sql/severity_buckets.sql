WITH e(bucket, lower, upper) AS (VALUES (0, 0.0, 0.2), (1, 0.2, 0.4), (2, 0.4, 0.6), (3, 0.6, 0.8), (4, 0.8, 1.0001))
SELECT CAST(e.bucket AS INTEGER) AS bucket, CAST(e.lower AS DOUBLE) AS lower, CAST(e.upper AS DOUBLE) AS upper,
       (SELECT count(*) FROM alert_archive a WHERE a.severity >= e.lower AND a.severity < e.upper) AS count
FROM e
