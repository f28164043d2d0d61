-- Product events conformed, filled, parsed, de-duplicated on all five values and filtered.
pe_raw AS (SELECT TRY_CAST(doc AS JSON) AS j0 FROM product_events),
pe_fields AS (
    SELECT json_type(j, '$.user_id') AS t_u, j->>'$.user_id' AS s_u,
           json_type(j, '$.customer_id') AS t_c, j->>'$.customer_id' AS s_c,
           json_type(j, '$.event_type') AS t_e, j->>'$.event_type' AS s_e,
           json_type(j, '$.session_duration') AS t_d, j->>'$.session_duration' AS s_d,
           CASE WHEN json_type(j, '$.timestamp') = 'OBJECT' THEN json_type(json_extract(j, '$.timestamp'), '$."$date"')
                ELSE json_type(j, '$.timestamp') END AS t_t,
           CASE WHEN json_type(j, '$.timestamp') = 'OBJECT' THEN json_extract(j, '$.timestamp')->>'$."$date"'
                ELSE j->>'$.timestamp' END AS s_t
    FROM (SELECT CASE WHEN json_type(j0) = 'OBJECT' THEN j0 END AS j FROM pe_raw)
),
pe_typed AS (
    SELECT
        CASE WHEN t_u IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(s_u AS BIGINT)
             WHEN t_u = 'VARCHAR' AND regexp_full_match(s_u, '[0-9]+') THEN TRY_CAST(s_u AS BIGINT) END AS user_id,
        CASE WHEN t_c IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(s_c AS BIGINT)
             WHEN t_c = 'VARCHAR' AND regexp_full_match(s_c, '[0-9]+') THEN TRY_CAST(s_c AS BIGINT) END AS customer_id,
        CASE WHEN t_e = 'VARCHAR' THEN s_e END AS event_type,
        CASE WHEN t_t = 'VARCHAR' AND regexp_full_match(s_t, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
                  THEN TRY_CAST(s_t AS TIMESTAMPTZ)
             WHEN t_t = 'VARCHAR' AND regexp_full_match(s_t, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                  THEN TRY_CAST(s_t || '+00:00' AS TIMESTAMPTZ)
             WHEN t_t IN ('UBIGINT', 'BIGINT') THEN make_timestamp(TRY_CAST(s_t AS BIGINT) * 1000)::TIMESTAMPTZ
             WHEN t_t = 'DOUBLE' THEN make_timestamp(CAST(round(CAST(s_t AS DOUBLE) * 1000) AS BIGINT))::TIMESTAMPTZ
        END AS "timestamp",
        coalesce(CASE WHEN t_d IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(s_d AS DOUBLE) END, 0.0) AS session_duration
    FROM pe_fields
),
clean AS (
    SELECT DISTINCT user_id, customer_id, event_type, "timestamp", session_duration
    FROM pe_typed WHERE session_duration < 86400
)
