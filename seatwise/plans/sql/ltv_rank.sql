WITH inv AS (SELECT DISTINCT invoice_id, subscription_id, total_usd FROM billing_invoices),
v AS (
    SELECT s.customer_id, p.plan_tier, sum(b.total_usd) AS lifetime_value
    FROM subscriptions s JOIN plans p ON s.plan_id = p.plan_id JOIN inv b ON s.subscription_id = b.subscription_id
    GROUP BY s.customer_id, p.plan_tier
),
t AS (
    SELECT plan_tier, CAST(sum(lifetime_value) * 100 AS HUGEINT) AS s_cents, count(lifetime_value) AS n
    FROM v GROUP BY plan_tier
),
x AS (
    SELECT v.*, t.s_cents AS den,
           (CAST(v.lifetime_value * 100 AS HUGEINT) * t.n - t.s_cents) * 10000 AS num
    FROM v JOIN t USING (plan_tier)
)
SELECT customer_id, plan_tier, CAST(lifetime_value AS DECIMAL(22, 2)) AS lifetime_value,
       CAST(rank() OVER (PARTITION BY plan_tier ORDER BY lifetime_value DESC NULLS FIRST) AS INTEGER) AS rank_in_tier,
       CASE WHEN den <> 0 AND num IS NOT NULL THEN
           sign(num) * sign(den) * ((2 * abs(num) + abs(den)) // (2 * abs(den))) / 100.0 END AS pct_diff_from_tier_avg
FROM x
