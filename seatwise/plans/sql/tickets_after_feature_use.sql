WITH
-- include: normalized_activity
, uses AS (
    SELECT _id, customer_id, event_ts, event_type AS feature FROM activity
    WHERE customer_id IS NOT NULL AND event_ts IS NOT NULL AND event_type <> ''
),
pairs AS (
    SELECT u._id, u.feature, t.ticket_id FROM uses u JOIN support_tickets t
      ON t.customer_id = u.customer_id AND t.created_at > u.event_ts AND t.created_at <= u.event_ts + INTERVAL 168 HOUR
),
overall AS (SELECT (SELECT count(DISTINCT _id) FROM pairs) / (SELECT count(*) FROM uses) AS rate)
SELECT u.feature, count(DISTINCT u._id) AS uses, count(DISTINCT p._id) AS followed_uses, count(DISTINCT p.ticket_id) AS tickets,
       count(DISTINCT p._id) / count(DISTINCT u._id) AS follow_rate,
       count(DISTINCT p._id) / count(DISTINCT u._id) / nullif((SELECT rate FROM overall), 0) AS lift
FROM uses u LEFT JOIN pairs p ON p._id = u._id GROUP BY u.feature
