WITH months AS (
    SELECT CAST(unnest(generate_series(CAST(date_trunc('month', min(start_date)) AS DATE),
                                       CAST(date_trunc('month', max(start_date)) AS DATE), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM subscriptions
),
base AS (
    SELECT m.month, p.plan_tier, count(DISTINCT s.customer_id) AS customers_at_start
    FROM months m JOIN subscriptions s ON s.start_date <= m.month AND (s.end_date IS NULL OR s.end_date > m.month)
    JOIN plans p ON p.plan_id = s.plan_id GROUP BY 1, 2
),
ch AS (SELECT customer_id, churned_at FROM customers WHERE churned_at IS NOT NULL),
last_sub AS (
    SELECT ch.customer_id, ch.churned_at, s.plan_id
    FROM ch JOIN subscriptions s
      ON s.customer_id = ch.customer_id
     AND s.created_at = (SELECT max(q.created_at) FROM subscriptions q
                         WHERE q.customer_id = ch.customer_id AND q.created_at <= ch.churned_at)
),
cells AS (
    SELECT CAST(date_trunc('month', l.churned_at) AS DATE) AS month, p.plan_tier,
           count(DISTINCT l.customer_id) AS churned_customers
    FROM last_sub l JOIN plans p ON p.plan_id = l.plan_id GROUP BY 1, 2
),
r AS (
    SELECT b.month, b.plan_tier, coalesce(c.churned_customers, 0) AS churned_customers, b.customers_at_start,
           year(b.month) * 12 + month(b.month) AS mi
    FROM base b LEFT JOIN cells c USING (month, plan_tier)
)
SELECT month, plan_tier, churned_customers, customers_at_start,
       sum(churned_customers) OVER w AS churned_window, sum(customers_at_start) OVER w AS customers_window,
       CAST(sum(churned_customers) OVER w AS DOUBLE) / sum(customers_at_start) OVER w AS rolling_churn_rate
FROM r
WINDOW w AS (PARTITION BY plan_tier ORDER BY mi RANGE BETWEEN 2 PRECEDING AND CURRENT ROW)
