WITH
-- include: clean_product_events
, fx AS (SELECT DISTINCT customer_id FROM clean WHERE event_type = 'feature_x_used' AND customer_id IS NOT NULL),
m AS (
    SELECT c.customer_id, c.customer_id IN (SELECT customer_id FROM fx) AS used_feature_x,
           bool_or(s.end_date IS NOT NULL) AS churned_any
    FROM customers c JOIN subscriptions s ON c.customer_id = s.customer_id GROUP BY 1, 2
)
SELECT used_feature_x, count(*) AS customers, count(*) FILTER (WHERE churned_any) AS churned_customers,
       CAST(count(*) FILTER (WHERE churned_any) AS DOUBLE) / count(*) AS churn_rate
FROM m GROUP BY used_feature_x
