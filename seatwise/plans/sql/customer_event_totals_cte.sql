-- Per customer with a subscription: subscription counts and clean event totals.
-- include: clean_product_events
, cet_subs AS (
    SELECT s.customer_id, count(*) AS subscriptions, count(s.end_date) AS ended_subscriptions
    FROM subscriptions s JOIN customers c ON c.customer_id = s.customer_id GROUP BY s.customer_id
),
cet_events AS (
    SELECT customer_id, count(*) AS events, count(event_type) AS typed_events,
           sum(session_duration) AS duration_sum, bool_or(event_type = 'feature_x_used') AS used
    FROM clean WHERE customer_id IS NOT NULL GROUP BY customer_id
),
totals AS (
    SELECT s.customer_id, s.subscriptions, s.ended_subscriptions,
           coalesce(e.events, 0) AS events, coalesce(e.typed_events, 0) AS typed_events,
           coalesce(e.duration_sum, 0.0) AS duration_sum, coalesce(e.used, false) AS used_feature_x
    FROM cet_subs s LEFT JOIN cet_events e USING (customer_id)
),
segments AS (
    SELECT customer_id, session_count, avg_session_duration,
        CASE WHEN n = 1 THEN 'Low Engagement'
             ELSE ['Low Engagement', 'Medium Engagement', 'High Engagement'][greatest(1, CAST(ceil(3.0 * (r - 1) / (n - 1)) AS INTEGER))] END AS segment
    FROM (
        SELECT customer_id, subscriptions * typed_events AS session_count,
               CASE WHEN events > 0 THEN duration_sum / events END AS avg_session_duration,
               row_number() OVER (ORDER BY subscriptions * typed_events, CAST(customer_id AS VARCHAR)) AS r,
               count(*) OVER () AS n
        FROM totals)
)
