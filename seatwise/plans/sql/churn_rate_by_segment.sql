WITH
-- include: customer_event_totals_cte
SELECT s.segment, count(*) AS customers, count(c.churned_at) AS churned_customers,
       CAST(count(c.churned_at) AS DOUBLE) / count(*) AS churn_rate
FROM segments s JOIN customers c USING (customer_id) GROUP BY s.segment
