WITH
-- include: clean_product_events
SELECT * FROM clean
