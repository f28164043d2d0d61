WITH first_plan AS (
  SELECT customer_id, plan_tier FROM subscriptions LEFT JOIN plans USING (plan_id)
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY created_at, subscription_id) = 1),
accounts AS (
  SELECT f.plan_tier AS first_tier, coalesce(churned_at < TIMESTAMPTZ '2025-01-01 00:00:00+00', false) AS gone,
         (epoch_us(CASE WHEN churned_at < TIMESTAMPTZ '2025-01-01 00:00:00+00' THEN churned_at ELSE TIMESTAMPTZ '2025-01-01 00:00:00+00' END)
          - epoch_us(created_at)) // 86400000000 AS tenure_days
  FROM customers LEFT JOIN first_plan f USING (customer_id)
  WHERE created_at < TIMESTAMPTZ '2025-01-01 00:00:00+00' AND (churned_at IS NULL OR churned_at >= created_at)),
events AS (SELECT first_tier, tenure_days, count(*) AS churned FROM accounts WHERE gone GROUP BY ALL),
risk AS (
  SELECT *, (SELECT count(*) FROM accounts a WHERE a.first_tier IS NOT DISTINCT FROM e.first_tier AND a.tenure_days >= e.tenure_days) AS at_risk
  FROM events e)
SELECT first_tier, tenure_days, churned, at_risk,
       product(1 - churned / at_risk) OVER (PARTITION BY first_tier ORDER BY tenure_days) AS survival
FROM risk
