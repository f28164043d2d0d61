-- Activity documents, one row per distinct _id with its earliest arrival, fields typed by the document rules.
activity_first AS (
    SELECT _id, arg_min(doc, received_at) AS doc, min(received_at) AS received_at, count(*) AS n_lines
    FROM user_activity_logs GROUP BY _id
),
activity_raw AS (
    SELECT _id, received_at, n_lines, TRY_CAST(doc AS JSON) AS j0 FROM activity_first
),
activity_obj AS (
    SELECT _id, received_at, n_lines, coalesce(json_type(j0) = 'OBJECT', false) AS is_object,
           CASE WHEN json_type(j0) = 'OBJECT' THEN j0 END AS j
    FROM activity_raw
),
activity_fields AS (
    SELECT _id, received_at, n_lines, is_object,
        json_type(j, '$.customer_id') AS t_c1, j->>'$.customer_id' AS s_c1,
        json_type(j, '$.customerId') AS t_c2, j->>'$.customerId' AS s_c2,
        json_type(j, '$.member_id') AS t_m1, j->>'$.member_id' AS s_m1,
        json_type(j, '$.userId') AS t_m2, j->>'$.userId' AS s_m2,
        json_type(j, '$.event_type') AS t_e, j->>'$.event_type' AS s_e,
        json_type(j, '$.plan_tier') AS t_p, j->>'$.plan_tier' AS s_p,
        json_type(j, '$.session_duration_sec') AS t_d, j->>'$.session_duration_sec' AS s_d,
        json_type(j, '$.timestamp') AS t_t0, j->>'$.timestamp' AS s_t0,
        json_type(json_extract(j, '$.timestamp'), '$."$date"') AS t_t1,
        json_extract(j, '$.timestamp')->>'$."$date"' AS s_t1
    FROM activity_obj
),
activity_pick AS (
    SELECT *,
        CASE WHEN t_c1 IS NOT NULL AND t_c1 <> 'NULL' THEN t_c1 ELSE t_c2 END AS t_c,
        CASE WHEN t_c1 IS NOT NULL AND t_c1 <> 'NULL' THEN s_c1 ELSE s_c2 END AS s_c,
        CASE WHEN t_m1 IS NOT NULL AND t_m1 <> 'NULL' THEN t_m1 ELSE t_m2 END AS t_m,
        CASE WHEN t_m1 IS NOT NULL AND t_m1 <> 'NULL' THEN s_m1 ELSE s_m2 END AS s_m,
        CASE WHEN t_t0 = 'OBJECT' THEN t_t1 ELSE t_t0 END AS t_t,
        CASE WHEN t_t0 = 'OBJECT' THEN s_t1 ELSE s_t0 END AS s_t
    FROM activity_fields
),
activity_all AS (
    SELECT _id,
        CASE WHEN t_c IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(s_c AS BIGINT)
             WHEN t_c = 'VARCHAR' AND regexp_full_match(s_c, '[0-9]+') THEN TRY_CAST(s_c AS BIGINT) END AS customer_id,
        CASE WHEN t_m IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(s_m AS BIGINT)
             WHEN t_m = 'VARCHAR' AND regexp_full_match(s_m, '[0-9]+') THEN TRY_CAST(s_m AS BIGINT) END AS member_id,
        CASE WHEN t_e = 'VARCHAR' THEN s_e END AS event_type,
        CASE WHEN t_t = 'VARCHAR' AND regexp_full_match(s_t, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
                  THEN TRY_CAST(s_t AS TIMESTAMPTZ)
             WHEN t_t = 'VARCHAR' AND regexp_full_match(s_t, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                  THEN TRY_CAST(s_t || '+00:00' AS TIMESTAMPTZ)
             WHEN t_t IN ('UBIGINT', 'BIGINT') THEN make_timestamp(TRY_CAST(s_t AS BIGINT) * 1000)::TIMESTAMPTZ
             WHEN t_t = 'DOUBLE' THEN make_timestamp(CAST(round(CAST(s_t AS DOUBLE) * 1000) AS BIGINT))::TIMESTAMPTZ
        END AS event_ts,
        CASE WHEN t_d IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(s_d AS DOUBLE) END AS session_duration_sec,
        CASE WHEN t_p = 'VARCHAR' THEN s_p END AS plan_tier,
        received_at, n_lines, is_object,
        (t_t0 IS NOT NULL AND t_t0 <> 'NULL') AS has_timestamp
    FROM activity_pick
),
activity AS (
    SELECT _id, customer_id, member_id, event_type, event_ts, session_duration_sec, plan_tier, received_at
    FROM activity_all
)
