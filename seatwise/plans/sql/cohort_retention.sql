WITH
-- include: normalized_activity
, am AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', event_ts) AS DATE) AS month FROM activity
         WHERE customer_id IS NOT NULL AND event_ts IS NOT NULL),
co AS (SELECT customer_id, min(month) AS cohort FROM am GROUP BY 1),
sz AS (SELECT cohort, count(*) AS cohort_size FROM co GROUP BY 1)
SELECT co.cohort, CAST(date_diff('month', co.cohort, am.month) AS INTEGER) AS month_offset, sz.cohort_size,
       count(*) AS active_customers, count(*) * 100.0 / sz.cohort_size AS retention_pct
FROM am JOIN co USING (customer_id) JOIN sz USING (cohort)
GROUP BY 1, 2, 3
