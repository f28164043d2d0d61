WITH
-- include: normalized_activity
, st AS (SELECT * FROM (VALUES (1, 'signup'), (2, 'first_login'), (3, 'workspace_created'), (4, 'first_project'),
                               (5, 'invited_teammate')) v(stage_order, stage)),
c AS (SELECT st.stage_order, st.stage, (SELECT count(*) FROM activity a WHERE a.event_type = st.stage) AS events FROM st)
SELECT CAST(stage_order AS INTEGER) AS stage_order, stage, events,
       CASE WHEN lag(events) OVER (ORDER BY stage_order) IS NULL OR lag(events) OVER (ORDER BY stage_order) = 0 THEN 0.0
            ELSE (lag(events) OVER (ORDER BY stage_order) - events) * 100.0 / lag(events) OVER (ORDER BY stage_order) END AS drop_off_pct
FROM c
