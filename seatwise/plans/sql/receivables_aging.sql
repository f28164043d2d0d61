WITH attempts AS (SELECT DISTINCT attempt_id, invoice_id, attempted_at, outcome FROM payment_attempts),
per_invoice AS (
  SELECT invoice_id, min(attempted_at) FILTER (outcome = 'succeeded') AS paid_at,
         count(*) FILTER (outcome = 'failed' AND attempted_at < TIMESTAMPTZ '2025-01-01 00:00:00+00') AS failed
  FROM attempts GROUP BY invoice_id),
owed AS (
  SELECT s.customer_id, i.issued_at, i.total_usd, coalesce(a.failed, 0) AS failed, TIMESTAMPTZ '2025-01-01 00:00:00+00' - i.issued_at AS age
  FROM (SELECT DISTINCT * FROM billing_invoices) i LEFT JOIN subscriptions s USING (subscription_id) LEFT JOIN per_invoice a USING (invoice_id)
  WHERE i.issued_at < TIMESTAMPTZ '2025-01-01 00:00:00+00' AND i.total_usd > 0 AND i.status <> 'void'
    AND CASE WHEN a.paid_at IS NULL THEN i.status = 'open' ELSE a.paid_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00' END)
SELECT customer_id, count(*) AS invoices,
       coalesce(sum(total_usd) FILTER (age <= INTERVAL 30 DAY), 0) AS due_0_30,
       coalesce(sum(total_usd) FILTER (age > INTERVAL 30 DAY AND age <= INTERVAL 60 DAY), 0) AS due_31_60,
       coalesce(sum(total_usd) FILTER (age > INTERVAL 60 DAY AND age <= INTERVAL 90 DAY), 0) AS due_61_90,
       coalesce(sum(total_usd) FILTER (age > INTERVAL 90 DAY), 0) AS due_over_90,
       sum(total_usd) AS total_due, min(issued_at) AS oldest_issued_at, sum(failed) AS failed_attempts
FROM owed GROUP BY customer_id
