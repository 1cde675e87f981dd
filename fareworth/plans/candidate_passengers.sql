-- Passenger records left after the age and gender tests, with the count left per account.
WITH paying AS (
    SELECT DISTINCT user_id FROM bookings WHERE pnr_number IS NOT NULL AND user_id IS NOT NULL
), dedup AS (
    SELECT * FROM passengers
    WHERE created_at < TIMESTAMP '2020-03-16' AND user_id IN (SELECT user_id FROM paying)
    QUALIFY row_number() OVER (
        PARTITION BY user_id, name, age, gender, food_choice, berth_choice, opted_berth,
                     opted_ss_concession, bedroll_choice
        ORDER BY updated_at IS NULL DESC, updated_at DESC, created_at DESC) = 1
), acc AS (
    SELECT id AS user_id, name AS account_name, gender AS account_gender,
           CASE WHEN regexp_full_match(dob, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(dob, '%Y-%m-%d') AS DATE) END AS dob
    FROM users
), j AS (
    SELECT d.*, a.account_name, a.account_gender, a.dob,
           CAST(floor((DATE '2020-03-16' - a.dob) / 365.2425) AS INT) AS account_age
    FROM dedup d LEFT JOIN acc a ON a.user_id = d.user_id
), kept AS (
    SELECT * FROM j
    WHERE (account_age IS NULL OR (updated_at IS NOT NULL AND (age IS NULL OR
           age - (epoch(updated_at) - epoch(CAST(dob AS TIMESTAMP))) / 86400.0 / 365.2425 < 3)))
      AND (account_gender IS NULL OR coalesce(gender = account_gender, false))
)
SELECT user_id, created_at, updated_at, name,
       CASE WHEN account_age IS NOT NULL THEN account_age ELSE age END AS age,
       gender, food_choice, berth_choice, opted_berth, opted_ss_concession, bedroll_choice,
       account_name, CAST(count(*) OVER (PARTITION BY user_id) AS BIGINT) AS candidates
FROM kept
