-- Repeat purchase days, recency, age and mean repeat-day spend per customer, observation end 2019-12-01.
WITH tx AS (
    SELECT DISTINCT ON (id) id, user_id, CAST(created_at AS DATE) AS d,
           CASE WHEN commission = 0 THEN CAST(0.01 AS DECIMAL(18, 2)) ELSE commission END AS amount
    FROM bookings
    WHERE pnr_number IS NOT NULL AND user_id IS NOT NULL
      AND created_at >= TIMESTAMP '2018-06-01' AND CAST(created_at AS DATE) <= DATE '2019-12-01'
), daily AS (
    SELECT user_id, d, coalesce(sum(amount), 0) AS total FROM tx GROUP BY user_id, d
), agg AS (
    SELECT user_id, count(*) AS n, min(d) AS first_day, max(d) AS last_day,
           sum(total) AS all_total, arg_min(total, d) AS first_total
    FROM daily GROUP BY user_id
)
SELECT user_id, CAST(n - 1 AS BIGINT) AS frequency,
       CAST(last_day - first_day AS BIGINT) AS recency,
       CAST(DATE '2019-12-01' - first_day AS BIGINT) AS T,
       CASE WHEN n > 1 THEN CAST(all_total - first_total AS DOUBLE) / (n - 1) ELSE 0.0 END AS monetary_value
FROM agg
