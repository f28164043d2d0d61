WITH
-- include: account_months_cte
, observed AS (
    SELECT o.customer_id, o.month, o.churns, count(*) AS events
    FROM open_accounts o JOIN recent r ON r.customer_id = o.customer_id AND r.month = o.month GROUP BY 1, 2, 3
),
features AS (SELECT DISTINCT event_type AS feature FROM recent WHERE event_type <> ''),
uses AS (SELECT DISTINCT customer_id, month, event_type AS feature FROM recent),
cells AS (
    SELECT f.feature, o.events,
           count(*) FILTER (u.feature IS NOT NULL AND o.churns) AS a, count(*) FILTER (u.feature IS NOT NULL AND NOT o.churns) AS b,
           count(*) FILTER (u.feature IS NULL AND o.churns) AS c, count(*) FILTER (u.feature IS NULL AND NOT o.churns) AS d
    FROM features f CROSS JOIN observed o
    LEFT JOIN uses u ON u.customer_id = o.customer_id AND u.month = o.month AND u.feature = f.feature
    GROUP BY 1, 2
)
SELECT feature, CAST(sum(a + b) AS BIGINT) AS users, CAST(sum(a) AS BIGINT) AS user_churns,
       CAST(sum(c + d) AS BIGINT) AS others, CAST(sum(c) AS BIGINT) AS other_churns,
       sum(a * d / (a + b + c + d)) / nullif(sum(b * c / (a + b + c + d)), 0) AS odds_ratio
FROM cells GROUP BY feature HAVING sum(a + b) > 0
