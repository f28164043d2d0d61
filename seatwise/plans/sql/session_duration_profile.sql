WITH
-- include: clean_product_events
SELECT CAST(floor(session_duration / 3600) AS BIGINT) AS bucket, count(*) AS events, avg(session_duration) AS avg_duration
FROM clean GROUP BY 1
