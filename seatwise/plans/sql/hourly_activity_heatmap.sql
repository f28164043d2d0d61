WITH
-- include: normalized_activity
SELECT CAST(isodow(event_ts) AS INTEGER) AS weekday, CAST(hour(event_ts) AS INTEGER) AS hour, count(*) AS events,
       count(DISTINCT member_id) FILTER (WHERE member_id <> 0) AS active_members,
       avg(session_duration_sec) AS avg_duration
FROM activity WHERE event_ts IS NOT NULL GROUP BY 1, 2
