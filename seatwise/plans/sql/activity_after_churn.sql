WITH
-- include: normalized_activity
SELECT c.customer_id, c.churned_at, count(*) AS documents, min(a.event_ts) AS first_after, max(a.event_ts) AS last_after
FROM activity a JOIN customers c ON c.customer_id = a.customer_id
WHERE c.churned_at IS NOT NULL AND a.event_ts IS NOT NULL AND a.event_ts > c.churned_at
GROUP BY c.customer_id, c.churned_at
