WITH
-- include: clean_product_events
SELECT CAST("timestamp" AS DATE) AS day, event_type, count(*) AS events, count(DISTINCT customer_id) AS active_customers
FROM clean GROUP BY 1, 2
