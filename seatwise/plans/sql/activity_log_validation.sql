WITH
-- include: normalized_activity
, d AS (SELECT * FROM activity_all),
checks AS (
    SELECT 'invalid_json' AS check_name, count(*) FILTER (WHERE NOT is_object) AS failing FROM d
    UNION ALL SELECT 'redelivered_lines', sum(n_lines - 1) FROM d
    UNION ALL SELECT 'no_customer', count(*) FILTER (WHERE is_object AND customer_id IS NULL) FROM d
    UNION ALL SELECT 'no_member', count(*) FILTER (WHERE is_object AND member_id IS NULL) FROM d
    UNION ALL SELECT 'bad_timestamp', count(*) FILTER (WHERE is_object AND has_timestamp AND event_ts IS NULL) FROM d
    UNION ALL SELECT 'no_timestamp', count(*) FILTER (WHERE NOT is_object OR NOT has_timestamp) FROM d
    UNION ALL SELECT 'no_event_type', count(*) FILTER (WHERE event_type IS NULL OR event_type = '') FROM d
    UNION ALL SELECT 'late_arrival', count(*) FILTER (WHERE received_at > event_ts + INTERVAL 24 HOUR) FROM d
)
SELECT check_name, CAST(failing AS BIGINT) AS failing, (SELECT count(*) FROM d) AS documents FROM checks
