SELECT alert_id, strftime(timezone('UTC', "timestamp"), '%H:%M:%S') AS time_local, substring(card_id, 1, 12) AS card_short,
       CASE anomaly_kind WHEN 'large_amount' THEN 'LA' WHEN 'impossible_travel' THEN 'IT' WHEN 'high_frequency' THEN 'HF'
            WHEN 'new_geography' THEN 'NG' WHEN 'limit_exhaustion' THEN 'LE' WHEN 'structuring' THEN 'ST' END AS kind_code,
       severity, substring(description, 1, 50) AS description_short
FROM alert_archive
