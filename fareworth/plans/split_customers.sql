-- Training customers: first 8 hex digits of md5('0:' || user_id) below cccccccd.
WITH clv AS (
    SELECT DISTINCT user_id FROM bookings
    WHERE pnr_number IS NOT NULL AND user_id IS NOT NULL
      AND created_at >= TIMESTAMP '2018-06-01' AND created_at < TIMESTAMP '2019-12-01'
)
SELECT user_id, CAST(('0x' || substr(md5('0:' || CAST(user_id AS VARCHAR)), 1, 8)) AS UBIGINT)
                < 3435973837 AS is_train
FROM clv
