WITH ch AS (SELECT customer_id, churned_at FROM customers WHERE churned_at IS NOT NULL),
last_sub AS (
    SELECT ch.customer_id, ch.churned_at, s.plan_id
    FROM ch LEFT JOIN subscriptions s
      ON s.customer_id = ch.customer_id
     AND s.created_at = (SELECT max(q.created_at) FROM subscriptions q
                         WHERE q.customer_id = ch.customer_id AND q.created_at <= ch.churned_at)
),
cells AS (
    SELECT CAST(date_trunc('month', l.churned_at) AS DATE) AS month, p.plan_tier,
           count(DISTINCT l.customer_id) AS churned_customers
    FROM last_sub l LEFT JOIN plans p ON p.plan_id = l.plan_id GROUP BY 1, 2
)
SELECT c.month, c.plan_tier, c.churned_customers,
       (SELECT count(DISTINCT s.customer_id) FROM subscriptions s JOIN plans p ON p.plan_id = s.plan_id
        WHERE p.plan_tier = c.plan_tier AND s.start_date <= c.month
          AND (s.end_date IS NULL OR s.end_date > c.month)) AS customers_at_start,
       CAST(c.churned_customers AS DOUBLE) / nullif(
       (SELECT count(DISTINCT s.customer_id) FROM subscriptions s JOIN plans p ON p.plan_id = s.plan_id
        WHERE p.plan_tier = c.plan_tier AND s.start_date <= c.month
          AND (s.end_date IS NULL OR s.end_date > c.month)), 0) AS churn_rate
FROM cells c
