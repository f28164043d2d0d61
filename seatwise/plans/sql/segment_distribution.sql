WITH
-- include: customer_event_totals_cte
SELECT segment, count(*) AS customers FROM segments GROUP BY segment
