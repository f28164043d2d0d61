SELECT s.customer_id, s.subscription_id, p.subscription_id AS previous_subscription_id, s.created_at AS changed_at,
       p.plan_id AS previous_plan_id, s.plan_id,
       CASE WHEN pp.plan_id IS NULL OR cp.plan_id IS NULL OR pp.monthly_price_usd IS NULL OR cp.monthly_price_usd IS NULL THEN 'unknown'
            WHEN cp.monthly_price_usd > pp.monthly_price_usd THEN 'upgrade'
            WHEN cp.monthly_price_usd < pp.monthly_price_usd THEN 'downgrade'
            ELSE 'lateral' END AS change,
       CASE WHEN pp.plan_id IS NOT NULL AND cp.plan_id IS NOT NULL THEN pp.plan_tier <> cp.plan_tier END AS tier_changed
FROM subscriptions s JOIN subscriptions p
  ON p.customer_id = s.customer_id
 AND p.created_at = (SELECT max(q.created_at) FROM subscriptions q
                     WHERE q.customer_id = s.customer_id AND q.created_at < s.created_at)
LEFT JOIN plans pp ON pp.plan_id = p.plan_id
LEFT JOIN plans cp ON cp.plan_id = s.plan_id
