WITH inv AS (SELECT DISTINCT * FROM billing_invoices),
n AS (SELECT count(*) AS total_invoices FROM inv),
checks AS (
    SELECT 'repeated_rows' AS check_name, (SELECT count(*) FROM billing_invoices) - (SELECT count(*) FROM inv) AS failing
    UNION ALL SELECT 'null_total', count(*) FILTER (WHERE total_usd IS NULL) FROM inv
    UNION ALL SELECT 'negative_total', count(*) FILTER (WHERE total_usd < 0) FROM inv
    UNION ALL SELECT 'orphan_subscription', count(*) FILTER (WHERE subscription_id NOT IN (SELECT subscription_id FROM subscriptions)) FROM inv
    UNION ALL SELECT 'void', count(*) FILTER (WHERE status = 'void') FROM inv
)
SELECT check_name, CAST(failing AS BIGINT) AS failing, total_invoices FROM checks, n
