-- Accounts open at each month start, and the documents of the 30 days before it that had arrived by then.
-- include: normalized_activity
, months AS (
    SELECT CAST(range AS DATE) AS month, CAST(range AS TIMESTAMP)::TIMESTAMPTZ AS m
    FROM range(TIMESTAMP '2021-02-01', TIMESTAMP '2024-12-02', INTERVAL 1 MONTH)
),
open_accounts AS (
    SELECT c.customer_id, month, m,
           coalesce(date_trunc('month', c.churned_at) = m, false) AS churns
    FROM customers c JOIN months ON c.created_at < m AND (c.churned_at IS NULL OR c.churned_at >= m)
),
recent AS (
    SELECT a.customer_id, month, a.member_id, a.event_type
    FROM activity a JOIN months ON a.event_ts < m AND a.event_ts >= m - INTERVAL 30 DAY AND a.received_at < m
    WHERE a.customer_id IS NOT NULL
)
