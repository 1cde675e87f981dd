-- Saved passengers of paying accounts, one row per distinct record, keeping the latest save.
WITH paying AS (
    SELECT DISTINCT user_id FROM bookings WHERE pnr_number IS NOT NULL AND user_id IS NOT NULL
), p AS (
    SELECT * FROM passengers
    WHERE created_at < TIMESTAMP '2020-03-16' AND user_id IN (SELECT user_id FROM paying)
)
SELECT user_id, created_at, updated_at, name, age, gender, food_choice, berth_choice,
       opted_berth, opted_ss_concession, bedroll_choice
FROM p
QUALIFY row_number() OVER (
    PARTITION BY user_id, name, age, gender, food_choice, berth_choice, opted_berth,
                 opted_ss_concession, bedroll_choice
    ORDER BY updated_at IS NULL DESC, updated_at DESC, created_at DESC) = 1
