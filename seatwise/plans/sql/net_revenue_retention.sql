WITH inv AS (SELECT DISTINCT * FROM billing_invoices),
m AS (
    SELECT s.customer_id, CAST(date_trunc('month', i.issued_at) AS DATE) AS month, sum(i.total_usd) AS value
    FROM inv i JOIN subscriptions s ON s.subscription_id = i.subscription_id GROUP BY 1, 2
),
c AS (SELECT customer_id, min(month) AS cohort FROM m GROUP BY 1),
cells AS (
    SELECT c.cohort, CAST(date_diff('month', c.cohort, m.month) AS INTEGER) AS month_offset, count(*) AS customers,
           CAST(sum(m.value) AS DECIMAL(22, 2)) AS invoiced_usd
    FROM m JOIN c USING (customer_id) GROUP BY 1, 2
)
SELECT cohort, month_offset, customers, invoiced_usd,
       max(CASE WHEN month_offset = 0 THEN invoiced_usd END) OVER (PARTITION BY cohort) AS base_usd,
       CASE WHEN max(CASE WHEN month_offset = 0 THEN invoiced_usd END) OVER (PARTITION BY cohort) <> 0
            THEN CAST(invoiced_usd AS DOUBLE) * 100.0
                 / CAST(max(CASE WHEN month_offset = 0 THEN invoiced_usd END) OVER (PARTITION BY cohort) AS DOUBLE) END
           AS revenue_retention_pct
FROM cells
