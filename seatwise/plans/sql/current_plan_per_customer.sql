SELECT r.customer_id, r.subscription_id, r.plan_id, p.plan_name, p.plan_tier, r.status, r.created_at AS started_at,
       r.subscriptions
FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC, subscription_id DESC) AS rn,
           count(*) OVER (PARTITION BY customer_id) AS subscriptions
    FROM subscriptions
) r LEFT JOIN plans p ON p.plan_id = r.plan_id
WHERE r.rn = 1
