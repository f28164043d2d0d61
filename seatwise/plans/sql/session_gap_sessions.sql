WITH
-- include: normalized_activity
, marked AS (
  SELECT member_id, event_ts,
         CASE WHEN event_ts - lag(event_ts) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
  FROM activity WHERE member_id IS NOT NULL AND member_id <> 0 AND event_ts IS NOT NULL
  WINDOW w AS (PARTITION BY member_id ORDER BY event_ts)),
numbered AS (
  SELECT member_id, event_ts,
         sum(starts) OVER (PARTITION BY member_id ORDER BY event_ts ROWS UNBOUNDED PRECEDING) AS session
  FROM marked)
SELECT member_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS documents,
       CAST(epoch_us(max(event_ts)) - epoch_us(min(event_ts)) AS DOUBLE) / 1000000 AS length_sec
FROM numbered GROUP BY member_id, session
