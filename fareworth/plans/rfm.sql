-- Recency, frequency and revenue per customer over confirmed bookings of the reporting window.
WITH tx AS (
    SELECT DISTINCT ON (id) id, user_id, created_at, commission
    FROM bookings
    WHERE pnr_number IS NOT NULL AND user_id IS NOT NULL
      AND created_at >= TIMESTAMP '2018-06-01' AND created_at < TIMESTAMP '2020-03-16'
)
SELECT user_id,
       CAST(DATE '2020-03-16' - max(CAST(created_at AS DATE)) AS BIGINT) AS recency_days,
       CAST(count(DISTINCT CAST(created_at AS DATE)) AS BIGINT) AS purchase_days,
       CAST(coalesce(sum(commission), 0) AS DECIMAL(28, 2)) AS revenue
FROM tx
GROUP BY user_id
