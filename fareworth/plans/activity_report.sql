-- Active and inactive users overall, by competitor count and per app.
WITH apps AS (
WITH dev AS (
    SELECT DISTINCT user_id, device_id FROM user_devices WHERE user_id IS NOT NULL
), flags AS (
    SELECT d.user_id,
           coalesce(bool_or(a.package_name = 'com.ticketfox.lite'), false) AS ticketfox,
           coalesce(bool_or(a.package_name = 'org.railmate.pro'), false) AS railmate,
           coalesce(bool_or(a.package_name = 'in.trainspy.app'), false) AS trainspy,
           coalesce(bool_or(a.package_name = 'com.berthbuddy.mobile'), false) AS berthbuddy
    FROM dev d LEFT JOIN device_apps a ON a.device_id = d.device_id
    GROUP BY d.user_id
)
SELECT user_id, ticketfox, railmate, trainspy, berthbuddy,
       CAST(CAST(ticketfox AS INT) + CAST(railmate AS INT) + CAST(trainspy AS INT)
            + CAST(berthbuddy AS INT) AS INT) AS competitors
FROM flags
), att AS (
    SELECT DISTINCT ON (id) id, user_id, pnr_number IS NOT NULL AS converted
    FROM bookings WHERE user_id IS NOT NULL
)
, base AS (
    SELECT att.user_id, bool_or(att.converted) AS active,
           any_value(apps.ticketfox) AS ticketfox, any_value(apps.railmate) AS railmate,
           any_value(apps.trainspy) AS trainspy, any_value(apps.berthbuddy) AS berthbuddy,
           any_value(apps.competitors) AS competitors
    FROM att JOIN apps ON apps.user_id = att.user_id GROUP BY att.user_id
), cuts AS (
    SELECT 'all' AS cut, 'all' AS level, * FROM base
    UNION ALL SELECT 'competitors', CAST(competitors AS VARCHAR), * FROM base
    UNION ALL SELECT 'app', 'ticketfox', * FROM base WHERE ticketfox
    UNION ALL SELECT 'app', 'railmate', * FROM base WHERE railmate
    UNION ALL SELECT 'app', 'trainspy', * FROM base WHERE trainspy
    UNION ALL SELECT 'app', 'berthbuddy', * FROM base WHERE berthbuddy
)
SELECT cut, level, CAST(count(*) FILTER (WHERE active) AS BIGINT) AS active,
       CAST(count(*) FILTER (WHERE NOT active) AS BIGINT) AS inactive
FROM cuts GROUP BY cut, level
