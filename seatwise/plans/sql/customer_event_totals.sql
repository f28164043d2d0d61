WITH
-- include: customer_event_totals_cte
SELECT * FROM totals
