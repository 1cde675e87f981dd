-- Feature array [frequency, T, recency, time_between, revenue, avg_basket_value] and label per customer.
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
           coalesce(CAST(sum(commission) FILTER (WHERE d < DATE '2019-12-01') AS DOUBLE), 0.0) AS revenue,
           coalesce(CAST(sum(commission) FILTER (WHERE d >= DATE '2019-12-01') AS DOUBLE), 0.0) AS target
    FROM tx GROUP BY user_id
)
SELECT user_id,
       [CAST(frequency AS DOUBLE), CAST(DATE '2019-12-01' - first_day AS DOUBLE),
        CAST(last_day - first_day AS DOUBLE), CAST(last_day - first_day AS DOUBLE) / frequency,
        revenue, revenue / frequency] AS features,
       target AS label
FROM agg WHERE frequency > 0
