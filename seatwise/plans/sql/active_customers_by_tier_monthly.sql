WITH months AS (
    SELECT CAST(unnest(generate_series(CAST(date_trunc('month', min(start_date)) AS DATE),
                                       CAST(date_trunc('month', max(start_date)) AS DATE), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM subscriptions
)
SELECT m.month, p.plan_tier, count(DISTINCT s.customer_id) AS active_customers
FROM months m JOIN subscriptions s ON s.start_date <= m.month AND (s.end_date IS NULL OR s.end_date > m.month)
JOIN plans p ON p.plan_id = s.plan_id
GROUP BY 1, 2
