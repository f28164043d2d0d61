WITH inv AS (SELECT DISTINCT * FROM billing_invoices)
SELECT CAST(date_trunc('month', i.issued_at) AS DATE) AS month, p.plan_tier, i.status,
       count(*) AS invoices, CAST(sum(i.total_usd) AS DECIMAL(22, 2)) AS total_usd
FROM inv i LEFT JOIN subscriptions s ON s.subscription_id = i.subscription_id
LEFT JOIN plans p ON p.plan_id = s.plan_id
GROUP BY 1, 2, 3
