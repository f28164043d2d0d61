WITH
-- include: account_months_cte
, held AS (
    SELECT o.customer_id, o.month, arg_max(s.plan_id, (s.created_at, s.subscription_id)) AS plan_id
    FROM open_accounts o JOIN subscriptions s ON s.customer_id = o.customer_id AND s.created_at < o.m GROUP BY 1, 2
),
billed AS (
    SELECT s.customer_id, month, sum(i.total_usd) AS usd
    FROM (SELECT DISTINCT * FROM billing_invoices) i JOIN subscriptions s ON s.subscription_id = i.subscription_id
    JOIN months ON i.issued_at < m AND i.issued_at >= m - INTERVAL 90 DAY GROUP BY 1, 2
),
asked AS (
    SELECT customer_id, month, count(*) AS n
    FROM support_tickets t JOIN months ON t.created_at < m AND t.created_at >= m - INTERVAL 90 DAY GROUP BY 1, 2
),
used AS (
    SELECT customer_id, month, count(*) AS n, count(DISTINCT member_id) FILTER (member_id <> 0) AS members FROM recent GROUP BY 1, 2
)
SELECT o.customer_id, o.month, p.plan_tier, CAST(coalesce(b.usd, 0) AS DECIMAL(22, 2)) AS invoiced_90d,
       coalesce(a.n, 0) AS tickets_90d, coalesce(u.n, 0) AS events_30d, coalesce(u.members, 0) AS active_members_30d, o.churns
FROM open_accounts o
LEFT JOIN held h ON h.customer_id = o.customer_id AND h.month = o.month
LEFT JOIN plans p ON p.plan_id = h.plan_id
LEFT JOIN billed b ON b.customer_id = o.customer_id AND b.month = o.month
LEFT JOIN asked a ON a.customer_id = o.customer_id AND a.month = o.month
LEFT JOIN used u ON u.customer_id = o.customer_id AND u.month = o.month
