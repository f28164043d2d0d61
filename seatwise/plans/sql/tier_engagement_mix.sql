WITH
-- include: normalized_activity
SELECT plan_tier, count(*) AS documents, count(DISTINCT customer_id) AS customers,
       avg(session_duration_sec) AS avg_duration,
       count(*) * 100.0 / (SELECT count(*) FROM activity) AS share_pct
FROM activity GROUP BY plan_tier
