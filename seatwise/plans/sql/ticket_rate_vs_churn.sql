WITH n AS (
    SELECT c.customer_id, c.churned_at, (SELECT count(*) FROM support_tickets t WHERE t.customer_id = c.customer_id) AS n
    FROM customers c
)
SELECT CASE WHEN n = 0 THEN '0' WHEN n <= 2 THEN '1-2' WHEN n <= 5 THEN '3-5' ELSE '6+' END AS band,
       count(*) AS customers, count(churned_at) AS churned_customers, CAST(count(churned_at) AS DOUBLE) / count(*) AS churn_rate
FROM n GROUP BY 1
