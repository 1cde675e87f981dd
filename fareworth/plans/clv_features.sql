-- Six features before the 2019-12-01 cutoff and the revenue of the next 90 days.
WITH tx AS (
    SELECT DISTINCT ON (id) id, user_id, CAST(created_at AS DATE) AS d, commission
    FROM bookings
    WHERE pnr_number IS NOT NULL AND user_id IS NOT NULL
      AND created_at >= TIMESTAMP '2018-06-01' AND created_at < TIMESTAMP '2020-02-29'
), agg AS (
    SELECT user_id,
           min(d) FILTER (WHERE d < DATE '2019-12-01') AS first_day,
           max(d) FILTER (WHERE d < DATE '2019-12-01') AS last_day,
           count(DISTINCT d) FILTER (WHERE d < DATE '2019-12-01') AS frequency,
           sum(commission) FILTER (WHERE d < DATE '2019-12-01') AS revenue,
           sum(commission) FILTER (WHERE d >= DATE '2019-12-01') AS target
    FROM tx GROUP BY user_id
)
SELECT user_id,
       CAST(frequency AS BIGINT) AS frequency,
       CAST(last_day - first_day AS BIGINT) AS recency,
       CAST(DATE '2019-12-01' - first_day AS BIGINT) AS T,
       CAST(last_day - first_day AS DOUBLE) / frequency AS time_between,
       coalesce(CAST(revenue AS DOUBLE), 0.0) AS revenue,
       coalesce(CAST(revenue AS DOUBLE), 0.0) / frequency AS avg_basket_value,
       coalesce(CAST(target AS DOUBLE), 0.0) AS target_revenue
FROM agg WHERE frequency > 0
