-- Each booker's home city: the single known city shared by modal origins and modal destinations.
WITH tx AS (
    SELECT DISTINCT ON (id) id, user_id, origin, dest
    FROM bookings WHERE pnr_number IS NOT NULL AND user_id IS NOT NULL
), sides AS (
    SELECT user_id, 'origin' AS side, origin AS code FROM tx
    UNION ALL SELECT user_id, 'dest', dest FROM tx
), counts AS (
    SELECT user_id, side, code, count(*) AS n FROM sides WHERE code IS NOT NULL GROUP BY ALL
), modes AS (
    SELECT * FROM counts QUALIFY n = max(n) OVER (PARTITION BY user_id, side)
), sc AS (
    SELECT s.code, c.name AS city FROM stations s JOIN cities c ON c.id = s.city_id
), mapped AS (
    SELECT DISTINCT m.user_id, m.side, sc.city FROM modes m LEFT JOIN sc ON sc.code = m.code
), common AS (
    SELECT o.user_id, o.city FROM mapped o JOIN mapped d
      ON o.user_id = d.user_id AND o.city IS NOT DISTINCT FROM d.city
     AND o.side = 'origin' AND d.side = 'dest'
), per AS (
    SELECT user_id, count(*) AS members, count(city) AS known, max(city) AS city
    FROM common GROUP BY user_id
)
SELECT u.user_id, CASE WHEN per.members = 1 AND per.known = 1 THEN per.city END AS city
FROM (SELECT DISTINCT user_id FROM tx) u LEFT JOIN per ON per.user_id = u.user_id
