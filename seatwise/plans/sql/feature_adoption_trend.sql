WITH
-- include: normalized_activity
, f AS (SELECT event_type AS feature, customer_id, CAST(date_trunc('month', min(event_ts)) AS DATE) AS month
        FROM activity WHERE customer_id IS NOT NULL AND event_ts IS NOT NULL AND event_type IS NOT NULL AND event_type <> ''
        GROUP BY 1, 2),
n AS (SELECT feature, month, count(*) AS new_adopters FROM f GROUP BY 1, 2)
SELECT feature, month, new_adopters,
       CAST(sum(new_adopters) OVER (PARTITION BY feature ORDER BY month) AS BIGINT) AS cumulative_adopters
FROM n
