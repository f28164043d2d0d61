WITH
-- include: customer_event_totals_cte
, tiers AS (
    SELECT s.customer_id, p.plan_tier FROM subscriptions s LEFT JOIN plans p ON p.plan_id = s.plan_id
    QUALIFY row_number() OVER (PARTITION BY s.customer_id ORDER BY s.created_at DESC, s.subscription_id DESC) = 1
),
filtered AS (
    SELECT CAST(date_trunc('month', c."timestamp") AS DATE) AS month, c.event_type, g.segment, t.plan_tier, c.customer_id,
           c.session_duration, c.customer_id IN (SELECT customer_id FROM subscriptions WHERE end_date IS NOT NULL) AS churned
    FROM clean c JOIN segments g ON g.customer_id = c.customer_id LEFT JOIN tiers t ON t.customer_id = c.customer_id
)
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(event_type) = 0 THEN 'event_type' END,
                 CASE WHEN grouping(segment) = 0 THEN 'segment' END, CASE WHEN grouping(plan_tier) = 0 THEN 'plan_tier' END) AS filters,
       month, event_type, segment, plan_tier, count(*) AS events, count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id) FILTER (churned) AS churned_customers, avg(session_duration) AS avg_session_duration
FROM filtered GROUP BY CUBE (month, event_type, segment, plan_tier) HAVING count(*) > 0
