WITH
-- include: normalized_activity
SELECT CAST(date_trunc('month', event_ts) AS DATE) AS month, plan_tier, count(*) AS events,
       count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT member_id) FILTER (WHERE member_id <> 0) AS active_members
FROM activity WHERE customer_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY 1, 2
