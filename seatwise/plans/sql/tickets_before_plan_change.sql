SELECT s.subscription_id, s.customer_id, s.created_at,
       count(t.ticket_id) AS tickets_before,
       count(t.ticket_id) FILTER (WHERE t.priority = 'urgent') AS urgent_tickets
FROM subscriptions s LEFT JOIN support_tickets t
  ON t.customer_id = s.customer_id
 AND t.created_at BETWEEN s.created_at - INTERVAL 30 DAY AND s.created_at
GROUP BY s.subscription_id, s.customer_id, s.created_at
