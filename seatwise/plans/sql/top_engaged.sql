WITH
-- include: normalized_activity
SELECT customer_id, count(*) AS engagement_score FROM activity WHERE plan_tier = 'free'
GROUP BY customer_id ORDER BY engagement_score DESC, customer_id ASC NULLS LAST LIMIT 20
