WITH
-- include: normalized_activity
SELECT _id, customer_id, event_type, event_ts, received_at,
       (epoch_us(received_at) - epoch_us(event_ts)) / 3600000000.0 AS delay_hours
FROM activity WHERE event_ts IS NOT NULL AND received_at - event_ts > INTERVAL 24 HOUR
