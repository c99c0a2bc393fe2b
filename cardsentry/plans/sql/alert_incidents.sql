-- Alerts of a card whose gaps are at most an hour, as one row.
WITH marked AS (
  SELECT *, "timestamp" - lag("timestamp") OVER (PARTITION BY card_id ORDER BY "timestamp") > INTERVAL 1 HOUR AS is_new
  FROM ({first_copies})
), grouped AS (
  SELECT *, sum(CASE WHEN is_new THEN 1 ELSE 0 END) OVER (PARTITION BY card_id ORDER BY "timestamp") AS incident FROM marked
)
SELECT card_id, min("timestamp") AS started, max("timestamp") AS ended, count(*) AS n_alerts,
       count(DISTINCT transaction_id) AS n_transactions, list_sort(list(DISTINCT anomaly_kind)) AS kinds,
       max(severity) AS max_severity
FROM grouped GROUP BY card_id, incident
