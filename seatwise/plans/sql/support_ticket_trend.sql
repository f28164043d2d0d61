SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, priority, count(*) AS tickets,
       count(DISTINCT customer_id) AS customers, count(*) FILTER (WHERE customer_id IS NULL) AS unknown_sender_tickets
FROM support_tickets GROUP BY 1, 2
