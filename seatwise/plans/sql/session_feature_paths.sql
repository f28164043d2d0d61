WITH
-- include: normalized_activity
, docs AS (
  SELECT _id, member_id, event_ts, event_type,
         CASE WHEN event_ts - lag(event_ts) OVER (PARTITION BY member_id ORDER BY event_ts) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
  FROM activity WHERE member_id IS NOT NULL AND member_id <> 0 AND event_ts IS NOT NULL),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY member_id ORDER BY event_ts RANGE UNBOUNDED PRECEDING) AS session FROM docs),
steps AS (
  SELECT member_id, event_type AS feature,
         lead(event_type) OVER (PARTITION BY member_id, session ORDER BY event_ts, _id) AS next_feature
  FROM numbered WHERE event_type <> '')
SELECT feature, next_feature, count(*) AS steps, count(DISTINCT member_id) AS members,
       count(*) / sum(count(*)) OVER (PARTITION BY feature) * 100 AS share_pct
FROM steps WHERE next_feature IS NOT NULL GROUP BY feature, next_feature
