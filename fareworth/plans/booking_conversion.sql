-- Each booking attempt of app-profiled users, marked converted or not, with the user's flags.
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
SELECT att.id, att.user_id, att.converted, apps.ticketfox, apps.railmate, apps.trainspy,
       apps.berthbuddy, apps.competitors
FROM att JOIN apps ON apps.user_id = att.user_id
