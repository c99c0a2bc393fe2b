SELECT 'totals' AS report, 'total' AS name, CAST(total AS BIGINT) AS value,
       CAST(NULL AS DOUBLE) AS mean_severity, CAST(NULL AS DOUBLE) AS max_severity
FROM ({archive_totals})
UNION ALL
SELECT 'totals', 'last_hour', CAST(last_hour AS BIGINT), NULL, NULL FROM ({archive_totals})
UNION ALL
SELECT 'kind', anomaly_kind, CAST(count AS BIGINT), mean_severity, max_severity FROM ({kind_severity_stats})
UNION ALL
SELECT 'bucket',
       CASE bucket WHEN 0 THEN '0-0.2' WHEN 1 THEN '0.2-0.4' WHEN 2 THEN '0.4-0.6' WHEN 3 THEN '0.6-0.8' ELSE '0.8-1.0' END,
       CAST(count AS BIGINT), NULL, NULL
FROM ({severity_buckets})
UNION ALL
SELECT 'top_card', card_id, CAST(count AS BIGINT), NULL, NULL FROM ({top_alerted_cards})
