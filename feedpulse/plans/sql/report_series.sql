-- The ten daily chart lines of the feed and app reports, 2022-12-07 to 2022-12-13.
WITH
    presence AS (
        SELECT date, user_id, bool_or(in_feed) AS in_feed, bool_or(in_messages) AS in_messages
        FROM (
            SELECT CAST(timezone('UTC', time) AS DATE) AS date, user_id, true AS in_feed, false AS in_messages
            FROM feed_actions WHERE CAST(timezone('UTC', time) AS DATE) BETWEEN DATE '2022-12-07' AND DATE '2022-12-13'
            UNION ALL
            SELECT CAST(timezone('UTC', time) AS DATE), user_id, false, true
            FROM message_actions WHERE CAST(timezone('UTC', time) AS DATE) BETWEEN DATE '2022-12-07' AND DATE '2022-12-13'
        ) t
        GROUP BY 1, 2
    ),
    segments AS (
        SELECT date, CASE WHEN in_feed AND in_messages THEN 'both' WHEN in_feed THEN 'feed' ELSE 'messages' END AS app,
               CAST(count(*) AS BIGINT) AS users
        FROM presence GROUP BY 1, 2
    ),
    activity AS (
        SELECT f.date, f.views, f.likes, m.messages
        FROM (SELECT CAST(timezone('UTC', time) AS DATE) AS date,
    CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
    CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes FROM feed_actions WHERE CAST(timezone('UTC', time) AS DATE) BETWEEN DATE '2022-12-07' AND DATE '2022-12-13' GROUP BY 1) f
        JOIN (SELECT CAST(timezone('UTC', time) AS DATE) AS date, CAST(count(*) AS BIGINT) AS messages
              FROM message_actions WHERE CAST(timezone('UTC', time) AS DATE) BETWEEN DATE '2022-12-07' AND DATE '2022-12-13' GROUP BY 1) m ON f.date = m.date
    ),
    kpis AS (
        SELECT CAST(timezone('UTC', time) AS DATE) AS date, CAST(count(DISTINCT user_id) AS BIGINT) AS users,
    CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
    CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes
        FROM feed_actions WHERE CAST(timezone('UTC', time) AS DATE) BETWEEN DATE '2022-12-07' AND DATE '2022-12-13' GROUP BY 1
    )
SELECT 'feed' AS chart, 'users' AS series, date, CAST(users AS DOUBLE) AS value FROM kpis
UNION ALL SELECT 'feed', 'views', date, views FROM kpis
UNION ALL SELECT 'feed', 'likes', date, likes FROM kpis
UNION ALL SELECT 'feed', 'ctr', date, CASE WHEN views = 0 THEN NULL ELSE CAST(likes AS DOUBLE) / views END FROM kpis
UNION ALL SELECT CASE WHEN app = 'both' THEN 'both' ELSE 'dau' END, app, date, users FROM segments
UNION ALL SELECT 'activity', 'views', date, views FROM activity
UNION ALL SELECT 'activity', 'likes', date, likes FROM activity
UNION ALL SELECT 'activity', 'messages', date, messages FROM activity
