WITH
-- include: normalized_activity
, cur AS (
    SELECT customer_id, plan_id FROM (
        SELECT customer_id, plan_id,
               row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC, subscription_id DESC) AS rn
        FROM subscriptions) WHERE rn = 1
),
inv AS (SELECT DISTINCT * FROM billing_invoices),
ltv AS (SELECT s.customer_id, sum(i.total_usd) AS lifetime_value FROM inv i
        JOIN subscriptions s ON s.subscription_id = i.subscription_id GROUP BY 1),
tk AS (SELECT customer_id, count(*) AS n FROM support_tickets
       WHERE created_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 90 DAY
         AND created_at < TIMESTAMPTZ '2025-01-01 00:00:00+00' GROUP BY 1),
ev AS (SELECT customer_id, count(*) AS n FROM activity
       WHERE event_ts >= TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 30 DAY
         AND event_ts < TIMESTAMPTZ '2025-01-01 00:00:00+00' GROUP BY 1)
SELECT c.customer_id, c.company_name, p.plan_tier AS current_plan_tier,
       CAST(ltv.lifetime_value AS DECIMAL(22, 2)) AS lifetime_value,
       coalesce(tk.n, 0) AS tickets_90d, coalesce(ev.n, 0) AS events_30d, c.churned_at IS NOT NULL AS churned
FROM customers c LEFT JOIN cur USING (customer_id) LEFT JOIN plans p ON p.plan_id = cur.plan_id
LEFT JOIN ltv USING (customer_id) LEFT JOIN tk USING (customer_id) LEFT JOIN ev USING (customer_id)
