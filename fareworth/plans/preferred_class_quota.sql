-- Each booker's most frequent travel class and quota, the smallest value on a tie.
WITH tx AS (
    SELECT DISTINCT ON (id) id, user_id, travel_class, quota
    FROM bookings WHERE pnr_number IS NOT NULL AND user_id IS NOT NULL
), cls AS (
    SELECT user_id, travel_class AS v, count(*) AS n FROM tx WHERE travel_class IS NOT NULL GROUP BY ALL
), quo AS (
    SELECT user_id, quota AS v, count(*) AS n FROM tx WHERE quota IS NOT NULL GROUP BY ALL
), best_cls AS (
    SELECT user_id, v FROM cls
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, v COLLATE "C" ASC) = 1
), best_quo AS (
    SELECT user_id, v FROM quo
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, v COLLATE "C" ASC) = 1
)
SELECT u.user_id, c.v AS travel_class, q.v AS quota
FROM (SELECT DISTINCT user_id FROM tx) u
LEFT JOIN best_cls c ON c.user_id = u.user_id
LEFT JOIN best_quo q ON q.user_id = u.user_id
