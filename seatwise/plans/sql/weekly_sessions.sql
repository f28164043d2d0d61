WITH
-- include: normalized_activity
SELECT customer_id, CAST(isoyear(event_ts) AS INTEGER) AS year, CAST(week(event_ts) AS INTEGER) AS week,
       count(*) AS sessions,
       coalesce(quantile_cont(session_duration_sec, 0.25), 0.0) AS p25,
       coalesce(quantile_cont(session_duration_sec, 0.5), 0.0) AS p50,
       coalesce(quantile_cont(session_duration_sec, 0.75), 0.0) AS p75
FROM activity WHERE customer_id IS NOT NULL AND event_ts IS NOT NULL
GROUP BY 1, 2, 3
