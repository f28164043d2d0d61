WITH
-- include: customer_event_totals_cte
SELECT segment, count(*) AS customers, avg(session_count) AS avg_sessions, avg(avg_session_duration) AS avg_duration
FROM segments GROUP BY segment
