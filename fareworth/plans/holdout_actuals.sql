-- Each calibration customer's priced bookings, purchase days and revenue after 2019-12-01 00:00.
WITH tx AS (
    SELECT DISTINCT ON (id) id, user_id, created_at, CAST(created_at AS DATE) AS d,
           CASE WHEN commission = 0 THEN CAST(0.01 AS DECIMAL(18, 2)) ELSE commission END AS amount
    FROM bookings
    WHERE pnr_number IS NOT NULL AND user_id IS NOT NULL
      AND created_at >= TIMESTAMP '2018-06-01' AND created_at < TIMESTAMP '2020-02-29'
), users AS (
    SELECT DISTINCT user_id FROM tx WHERE d <= DATE '2019-12-01'
), h AS (
    SELECT user_id, count(amount) AS p, count(DISTINCT d) AS days, sum(amount) AS rev
    FROM tx WHERE created_at > TIMESTAMP '2019-12-01' GROUP BY user_id
)
SELECT u.user_id, CAST(coalesce(h.p, 0) AS BIGINT) AS actual_purchases,
       CAST(coalesce(h.days, 0) AS BIGINT) AS actual_days,
       coalesce(CAST(h.rev AS DOUBLE), 0.0) AS actual_revenue
FROM users u LEFT JOIN h ON h.user_id = u.user_id
