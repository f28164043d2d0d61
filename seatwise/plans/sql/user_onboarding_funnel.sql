WITH
-- include: normalized_activity
, ev AS (SELECT member_id, event_type, event_ts FROM activity
         WHERE event_ts IS NOT NULL AND member_id IS NOT NULL AND member_id <> 0),
s1 AS (SELECT member_id, min(event_ts) AS t FROM ev WHERE event_type = 'signup' GROUP BY 1),
s2 AS (SELECT e.member_id, min(e.event_ts) AS t, any_value(p.t) AS pt FROM ev e JOIN s1 p USING (member_id)
       WHERE e.event_type = 'first_login' AND e.event_ts >= p.t GROUP BY 1),
s3 AS (SELECT e.member_id, min(e.event_ts) AS t, any_value(p.t) AS pt FROM ev e JOIN s2 p USING (member_id)
       WHERE e.event_type = 'workspace_created' AND e.event_ts >= p.t GROUP BY 1),
s4 AS (SELECT e.member_id, min(e.event_ts) AS t, any_value(p.t) AS pt FROM ev e JOIN s3 p USING (member_id)
       WHERE e.event_type = 'first_project' AND e.event_ts >= p.t GROUP BY 1),
s5 AS (SELECT e.member_id, min(e.event_ts) AS t, any_value(p.t) AS pt FROM ev e JOIN s4 p USING (member_id)
       WHERE e.event_type = 'invited_teammate' AND e.event_ts >= p.t GROUP BY 1),
steps AS (
    SELECT 1 AS stage_order, 'signup' AS stage, (SELECT count(*) FROM s1) AS members, NULL::DOUBLE AS median_hours
    UNION ALL SELECT 2, 'first_login', (SELECT count(*) FROM s2), (SELECT median((epoch_us(t) - epoch_us(pt)) / 3600000000.0) FROM s2)
    UNION ALL SELECT 3, 'workspace_created', (SELECT count(*) FROM s3), (SELECT median((epoch_us(t) - epoch_us(pt)) / 3600000000.0) FROM s3)
    UNION ALL SELECT 4, 'first_project', (SELECT count(*) FROM s4), (SELECT median((epoch_us(t) - epoch_us(pt)) / 3600000000.0) FROM s4)
    UNION ALL SELECT 5, 'invited_teammate', (SELECT count(*) FROM s5), (SELECT median((epoch_us(t) - epoch_us(pt)) / 3600000000.0) FROM s5)
)
SELECT CAST(stage_order AS INTEGER) AS stage_order, stage, members,
       CASE WHEN stage_order > 1 AND lag(members) OVER (ORDER BY stage_order) > 0
            THEN members * 100.0 / lag(members) OVER (ORDER BY stage_order) END AS conversion_pct,
       median_hours
FROM steps
