WITH
-- include: clean_product_events
SELECT 'sql_rows' AS stage, (SELECT count(*) FROM customers c JOIN subscriptions s USING (customer_id)) AS rows
UNION ALL SELECT 'event_rows', (SELECT count(*) FROM product_events)
UNION ALL SELECT 'clean_rows', (SELECT count(*) FROM clean)
UNION ALL SELECT 'merged_rows', (SELECT count(*) FROM customers c JOIN subscriptions s USING (customer_id)
                                 LEFT JOIN clean e ON e.customer_id = c.customer_id)
UNION ALL SELECT 'segment_customers', (SELECT count(DISTINCT c.customer_id) FROM customers c
                                       JOIN subscriptions s USING (customer_id))
