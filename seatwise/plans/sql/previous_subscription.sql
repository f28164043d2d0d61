SELECT s.subscription_id, s.customer_id, s.created_at, p.subscription_id AS previous_subscription_id,
       p.plan_id AS previous_plan_id, p.created_at AS previous_created_at,
       CAST(floor((epoch_us(s.created_at) - epoch_us(p.created_at)) / 86400000000) AS BIGINT) AS gap_days
FROM subscriptions s JOIN subscriptions p
  ON p.customer_id = s.customer_id
 AND p.created_at = (SELECT max(q.created_at) FROM subscriptions q
                     WHERE q.customer_id = s.customer_id AND q.created_at < s.created_at)
