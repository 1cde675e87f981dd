-- Lifetime summary up to 2019-12-01 beside each customer's purchases and spend in the next 90 days.
WITH tx AS (
    SELECT DISTINCT ON (id) id, user_id, created_at, CAST(created_at AS DATE) AS d,
           CASE WHEN commission = 0 THEN CAST(0.01 AS DECIMAL(18, 2)) ELSE commission END AS amount
    FROM bookings
    WHERE pnr_number IS NOT NULL AND user_id IS NOT NULL
      AND created_at >= TIMESTAMP '2018-06-01' AND created_at < TIMESTAMP '2020-02-29'
), daily AS (
    SELECT user_id, d, coalesce(sum(amount), 0) AS total
    FROM tx WHERE created_at <= TIMESTAMP '2019-12-01' GROUP BY user_id, d
), agg AS (
    SELECT user_id, count(*) AS n, min(d) AS first_day, max(d) AS last_day,
           sum(total) AS all_total, arg_min(total, d) AS first_total
    FROM daily GROUP BY user_id
), hold AS (
    SELECT user_id, count(DISTINCT d) AS fh, avg(amount) AS mh
    FROM tx WHERE created_at > TIMESTAMP '2019-12-01' GROUP BY user_id
), last_hold AS (
    SELECT max(d) AS last_d FROM tx WHERE created_at > TIMESTAMP '2019-12-01'
)
SELECT a.user_id, CAST(n - 1 AS BIGINT) AS frequency_cal,
       CAST(last_day - first_day AS BIGINT) AS recency_cal,
       CAST(DATE '2019-12-01' - first_day AS BIGINT) AS T_cal,
       CASE WHEN n > 1 THEN CAST(all_total - first_total AS DOUBLE) / (n - 1) ELSE 0.0 END AS monetary_value_cal,
       CAST(coalesce(h.fh, 0) AS BIGINT) AS frequency_holdout,
       coalesce(CAST(h.mh AS DOUBLE), 0.0) AS monetary_value_holdout,
       CAST(l.last_d - DATE '2019-12-01' AS BIGINT) AS duration_holdout
FROM agg a LEFT JOIN hold h ON h.user_id = a.user_id CROSS JOIN last_hold l
