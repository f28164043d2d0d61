WITH
-- include: normalized_activity
,
-- include: clean_product_events
, documents AS (
    SELECT 'user_activity_logs' AS source, customer_id, member_id AS user_id FROM activity
    UNION ALL SELECT 'product_events', customer_id, user_id FROM pe_typed
),
outcomes AS (
    SELECT d.source, d.customer_id,
           CASE WHEN d.customer_id IS NULL THEN 'no_customer'
                WHEN d.customer_id NOT IN (SELECT customer_id FROM customers) THEN 'unknown_customer'
                WHEN d.user_id IS NULL OR d.user_id = 0 THEN 'no_user'
                WHEN m.member_id IS NULL THEN 'unknown_user'
                WHEN m.customer_id <> d.customer_id THEN 'other_account' ELSE 'matched' END AS outcome
    FROM documents d LEFT JOIN team_members m ON m.member_id = d.user_id
)
SELECT s.source, o.outcome, count(d.source) AS documents, count(DISTINCT d.customer_id) AS accounts,
       100.0::DOUBLE * count(d.source) / nullif((SELECT count(*) FROM outcomes x WHERE x.source = s.source), 0) AS share_pct
FROM (VALUES ('user_activity_logs'), ('product_events')) s(source)
CROSS JOIN (VALUES ('no_customer'), ('unknown_customer'), ('no_user'), ('unknown_user'), ('other_account'), ('matched')) o(outcome)
LEFT JOIN outcomes d ON d.source = s.source AND d.outcome = o.outcome
GROUP BY 1, 2
