-- Conversion of users with and without each competitor app; the spread between users gives the uncertainty.
WITH audited(app, package_name) AS (
    VALUES ('ticketfox', 'com.ticketfox.lite'), ('railmate', 'org.railmate.pro'),
           ('trainspy', 'in.trainspy.app'), ('berthbuddy', 'com.berthbuddy.mobile')
), installed AS (
    SELECT DISTINCT user_id, app FROM user_devices JOIN device_apps USING (device_id) JOIN audited USING (package_name)
), users AS (
    SELECT user_id, count(DISTINCT id) AS n, count(DISTINCT id) FILTER (WHERE pnr_number IS NOT NULL) AS c
    FROM bookings WHERE user_id IN (SELECT user_id FROM user_devices) GROUP BY user_id
), marked AS (
    SELECT audited.app, installed.app IS NOT NULL AS has, n, c
    FROM users CROSS JOIN audited LEFT JOIN installed ON installed.user_id = users.user_id AND installed.app = audited.app
), rated AS (
    SELECT *, sum(c) OVER g / sum(n) OVER g AS rate FROM marked WINDOW g AS (PARTITION BY app, has)
), sides AS (
    SELECT app, has, sum(n) AS attempts, max(rate) AS rate,
           CASE WHEN count(*) > 1 THEN count(*) / (count(*) - 1) * sum((c - rate * n) ^ 2) / sum(n) ^ 2 END AS variance
    FROM rated GROUP BY app, has
), effect AS (
    SELECT audited.app, coalesce(w.attempts, 0)::BIGINT AS attempts_with, coalesce(o.attempts, 0)::BIGINT AS attempts_without,
           w.rate AS rate_with, o.rate AS rate_without, w.rate - o.rate AS difference, sqrt(w.variance + o.variance) AS std_error
    FROM audited LEFT JOIN sides w ON w.app = audited.app AND w.has LEFT JOIN sides o ON o.app = audited.app AND NOT o.has
)
SELECT *, difference - 1.96 * std_error AS low, difference + 1.96 * std_error AS high FROM effect
