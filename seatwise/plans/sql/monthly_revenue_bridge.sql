WITH months AS (SELECT CAST(unnest(generate_series(DATE '2015-01-01', DATE '2025-01-01', INTERVAL 1 MONTH)) AS DATE) AS month),
held AS (
  SELECT m.month, s.customer_id, p.monthly_price_usd AS price, greatest(coalesce((
           SELECT arg_max(struct_pack(n := c.seats), (c.changed_at, c.change_id)).n FROM subscription_seats c
           WHERE c.subscription_id = s.subscription_id AND CAST(c.changed_at AS DATE) <= m.month), 1), 1) AS seats
  FROM months m JOIN subscriptions s ON s.start_date <= m.month AND (s.end_date IS NULL OR s.end_date > m.month)
  JOIN plans p ON p.plan_id = s.plan_id AND p.monthly_price_usd > 0),
state AS (SELECT month, customer_id, sum(price * seats) AS r, sum(seats) AS s FROM held GROUP BY ALL),
pairs AS (
  SELECT coalesce(a.month, CAST(b.month + INTERVAL 1 MONTH AS DATE)) AS month, coalesce(a.r, 0) AS r, coalesce(a.s, 0) AS s,
         coalesce(b.r, 0) AS r0, coalesce(b.s, 0) AS s0
  FROM state a FULL JOIN state b ON a.customer_id = b.customer_id AND a.month = b.month + INTERVAL 1 MONTH),
split AS (
  SELECT *, CASE WHEN r > 0 AND r0 > 0 THEN
    sign(s - s0) * ((2 * abs(s - s0) * CAST(r0 * 100 AS HUGEINT) + s0) // (2 * s0)) / 100 ELSE 0 END AS v
  FROM pairs WHERE month <= DATE '2025-01-01')
SELECT month, CAST(sum(r0) AS DECIMAL(22, 2)) AS opening,
       CAST(sum(CASE WHEN r0 = 0 THEN r ELSE 0 END) AS DECIMAL(22, 2)) AS gained,
       CAST(sum(CASE WHEN r = 0 THEN r0 ELSE 0 END) AS DECIMAL(22, 2)) AS lost,
       CAST(sum(v) AS DECIMAL(22, 2)) AS volume_change,
       CAST(sum(CASE WHEN r > 0 AND r0 > 0 THEN r - r0 - v ELSE 0 END) AS DECIMAL(22, 2)) AS price_change,
       CAST(sum(r) AS DECIMAL(22, 2)) AS closing
FROM split GROUP BY month
