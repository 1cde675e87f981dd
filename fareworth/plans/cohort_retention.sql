-- Customers still buying, and their revenue, in each month after their first purchase.
WITH tx AS (
    SELECT DISTINCT id, user_id, commission, date_trunc('month', created_at)::DATE AS month
    FROM bookings
    WHERE pnr_number IS NOT NULL AND user_id IS NOT NULL
      AND created_at >= TIMESTAMP '2018-06-01' AND created_at < TIMESTAMP '2020-03-16'
), births AS (
    SELECT user_id, min(month) AS cohort FROM tx GROUP BY user_id
), sizes AS (
    SELECT cohort, count(*) AS customers FROM births GROUP BY cohort
), grid AS (
    SELECT cohort, customers, unnest(generate_series(cohort, DATE '2020-03-01', INTERVAL 1 MONTH))::DATE AS month FROM sizes
), seen AS (
    SELECT cohort, month, count(DISTINCT user_id) AS active, count(*) AS bookings, sum(commission) AS revenue
    FROM tx JOIN births USING (user_id) GROUP BY cohort, month
)
SELECT cohort, date_diff('month', cohort, month) AS months_since, customers, coalesce(active, 0) AS active,
       coalesce(active, 0) / customers AS retention, coalesce(bookings, 0) AS bookings, coalesce(revenue, 0) AS revenue
FROM grid LEFT JOIN seen USING (cohort, month)
