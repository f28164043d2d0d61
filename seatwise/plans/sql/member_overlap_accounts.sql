SELECT email, count(DISTINCT customer_id) AS accounts, count(*) AS members, min(customer_id) AS first_account
FROM team_members WHERE email IS NOT NULL GROUP BY email HAVING count(DISTINCT customer_id) >= 2
