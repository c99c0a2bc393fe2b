-- Each archived alert once: its earliest stored copy, with the number of copies.
SELECT * EXCLUDE (rn) FROM (
  SELECT a.*, count(*) OVER (PARTITION BY alert_id) AS copies,
         row_number() OVER (PARTITION BY alert_id ORDER BY stored_at) AS rn
  FROM alert_archive a
) WHERE rn = 1
