-- Each account's strictly parsed birth date and whole age at 2020-03-16.
WITH parsed AS (
    SELECT id AS user_id,
           CASE WHEN regexp_full_match(dob, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(dob, '%Y-%m-%d') AS DATE) END AS dob
    FROM users
)
SELECT user_id, dob, CAST(floor((DATE '2020-03-16' - dob) / 365.2425) AS INT) AS age FROM parsed
