WITH
-- include: normalized_activity
, held AS (
  SELECT s.customer_id, s.created_at, s.subscription_id, p.plan_tier,
         lead(s.created_at) OVER (PARTITION BY s.customer_id ORDER BY s.created_at, s.subscription_id) AS until
  FROM subscriptions s LEFT JOIN plans p USING (plan_id))
SELECT a._id, a.customer_id, a.event_ts, a.plan_tier AS recorded_tier, h.subscription_id, h.plan_tier AS actual_tier,
       a.plan_tier = h.plan_tier AS tier_matches
FROM activity a LEFT JOIN held h
  ON h.customer_id = a.customer_id AND h.created_at <= a.event_ts AND (h.until IS NULL OR h.until > a.event_ts)
