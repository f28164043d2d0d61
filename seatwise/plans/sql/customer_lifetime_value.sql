WITH inv AS (SELECT DISTINCT * FROM billing_invoices)
SELECT s.customer_id, CAST(sum(i.total_usd) AS DECIMAL(22, 2)) AS lifetime_value,
       CAST(sum(i.total_usd) FILTER (WHERE i.status = 'paid') AS DECIMAL(22, 2)) AS paid_usd,
       count(*) AS invoices, min(i.issued_at) AS first_invoice_at, max(i.issued_at) AS last_invoice_at
FROM inv i JOIN subscriptions s ON s.subscription_id = i.subscription_id
GROUP BY s.customer_id
