WITH
-- include: normalized_activity
, docs AS (
    SELECT a.customer_id, a.event_ts, c.churned_at FROM activity a JOIN customers c ON c.customer_id = a.customer_id WHERE a.event_ts IS NOT NULL
),
accounts AS (SELECT customer_id, churned_at, date_trunc('month', min(event_ts)) AS first_month FROM docs GROUP BY 1, 2),
grid AS (
    SELECT customer_id, churned_at, first_month, unnest(generate_series(first_month + INTERVAL 3 MONTH, TIMESTAMPTZ '2024-12-01 00:00:00+00', INTERVAL 1 MONTH)) AS m
    FROM accounts
),
counted AS (
    SELECT g.customer_id, g.m, g.churned_at,
           count(*) FILTER (d.event_ts >= g.m) AS events,
           count(*) FILTER (d.event_ts < g.m AND d.event_ts >= g.m - INTERVAL 3 MONTH) / 3 AS baseline,
           max(d.event_ts) AS last_event_at
    FROM grid g JOIN docs d ON d.customer_id = g.customer_id AND d.event_ts < g.m + INTERVAL 1 MONTH
    GROUP BY 1, 2, 3
)
SELECT customer_id, CAST(m AS DATE) AS month, events, baseline, last_event_at
FROM counted
WHERE baseline >= 5 AND events < baseline / 2 AND (churned_at IS NULL OR churned_at >= m + INTERVAL 1 MONTH)
