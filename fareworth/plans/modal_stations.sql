-- All tied most frequent origin and destination codes of each booker, with their counts.
WITH tx AS (
    SELECT DISTINCT ON (id) id, user_id, origin, dest
    FROM bookings WHERE pnr_number IS NOT NULL AND user_id IS NOT NULL
), sides AS (
    SELECT user_id, 'origin' AS side, origin AS code FROM tx
    UNION ALL SELECT user_id, 'dest', dest FROM tx
), counts AS (
    SELECT user_id, side, code, count(*) AS bookings FROM sides WHERE code IS NOT NULL GROUP BY ALL
)
SELECT user_id, side, code, CAST(bookings AS BIGINT) AS bookings FROM counts
QUALIFY bookings = max(bookings) OVER (PARTITION BY user_id, side)
