SELECT c.customer_id, c.company_name, c.contact_email, s.plan_id, s.status, s.start_date, s.end_date
FROM customers c JOIN subscriptions s ON c.customer_id = s.customer_id
