SELECT count(*) AS total,
       count(*) FILTER (WHERE stored_at >= TIMESTAMPTZ '2026-03-16 00:00:00+00' - INTERVAL 1 HOUR) AS last_hour
FROM alert_archive
