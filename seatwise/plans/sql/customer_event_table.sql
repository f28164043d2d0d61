WITH
-- include: clean_product_events
, fx AS (SELECT DISTINCT customer_id FROM clean WHERE event_type = 'feature_x_used' AND customer_id IS NOT NULL)
SELECT c.customer_id, c.company_name, c.contact_email, s.plan_id, s.status, s.start_date, s.end_date,
       e.user_id, e.event_type, e."timestamp", e.session_duration,
       s.end_date IS NOT NULL AS churned, c.customer_id IN (SELECT customer_id FROM fx) AS used_feature_x
FROM customers c JOIN subscriptions s ON c.customer_id = s.customer_id
LEFT JOIN clean e ON e.customer_id = c.customer_id
