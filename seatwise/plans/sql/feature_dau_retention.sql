WITH
-- include: normalized_activity
, ud AS (
    SELECT DISTINCT event_type AS feature, member_id AS u, CAST(event_ts AS DATE) AS date FROM activity
    WHERE event_ts IS NOT NULL AND member_id IS NOT NULL AND member_id <> 0 AND event_type IS NOT NULL AND event_type <> ''
)
SELECT a.feature, a.date, count(*) AS dau,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM ud b WHERE b.feature = a.feature AND b.u = a.u
                                      AND b.date > a.date AND b.date <= a.date + 7)) AS retained_7d
FROM ud a GROUP BY a.feature, a.date
