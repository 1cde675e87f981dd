-- Confirmed bookings of the reporting window, one row per id, with their purchase day.
SELECT DISTINCT ON (id) id, user_id, created_at, commission AS revenue,
       CAST(created_at AS DATE) AS purchase_date
FROM bookings
WHERE pnr_number IS NOT NULL AND user_id IS NOT NULL
  AND created_at >= TIMESTAMP '2018-06-01' AND created_at < TIMESTAMP '2020-03-16'
