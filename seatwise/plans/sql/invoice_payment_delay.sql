WITH attempts AS (SELECT DISTINCT attempt_id, invoice_id, attempted_at, outcome FROM payment_attempts),
paid AS (SELECT invoice_id, min(attempted_at) AS paid_at FROM attempts WHERE outcome = 'succeeded' GROUP BY ALL),
invoices AS (
  SELECT DISTINCT i.invoice_id, p.plan_tier, i.issued_at, d.paid_at, (epoch_us(d.paid_at) - epoch_us(i.issued_at)) / 86400e6 AS delay_days
  FROM billing_invoices i LEFT JOIN subscriptions s USING (subscription_id) LEFT JOIN plans p USING (plan_id) LEFT JOIN paid d USING (invoice_id))
SELECT invoice_id, plan_tier, issued_at, paid_at, delay_days,
       (SELECT count(*) FROM attempts a WHERE a.invoice_id = i.invoice_id AND a.outcome = 'failed'
          AND (i.paid_at IS NULL OR a.attempted_at < i.paid_at)) AS failed_attempts,
       avg(delay_days) OVER (PARTITION BY plan_tier) AS tier_avg_delay_days
FROM invoices i
