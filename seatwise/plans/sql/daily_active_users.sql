WITH
-- include: normalized_activity
SELECT CAST(event_ts AS DATE) AS date, count(*) AS events,
       count(DISTINCT member_id) FILTER (WHERE member_id <> 0) AS active_members,
       count(DISTINCT customer_id) AS active_customers
FROM activity WHERE event_ts IS NOT NULL GROUP BY 1
