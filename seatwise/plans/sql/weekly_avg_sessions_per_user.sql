WITH
-- include: normalized_activity
SELECT customer_id, CAST(isoyear(event_ts) AS INTEGER) AS year, CAST(week(event_ts) AS INTEGER) AS week,
       count(*) AS sessions, count(DISTINCT member_id) AS active_members,
       CAST(count(*) AS DOUBLE) / count(DISTINCT member_id) AS avg_sessions_per_member
FROM activity WHERE customer_id IS NOT NULL AND member_id IS NOT NULL AND event_ts IS NOT NULL
GROUP BY 1, 2, 3
