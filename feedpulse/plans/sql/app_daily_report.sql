-- The app report's outbox message for the run at 2022-12-14 11:00 UTC.
SELECT 'app_daily' AS report, TIMESTAMP '2022-12-14 11:00:00' AS as_of, date, users_single_service, users_total, views, likes, messages, text
FROM (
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
    per_date AS (
        SELECT date, CAST(sum(CASE WHEN app IN ('feed', 'messages') THEN users ELSE 0 END) AS BIGINT) AS users_single_service,
               CAST(sum(users) AS BIGINT) AS users_total
        FROM segments GROUP BY date
    ),
    latest AS (SELECT * FROM per_date ORDER BY date DESC LIMIT 1)
SELECT l.date, l.users_single_service, l.users_total, a.views, a.likes, a.messages,
       'App report for ' || strftime(l.date, '%Y-%m-%d') || ': users of one service ' || CAST(l.users_single_service AS VARCHAR)
       || ', all active users ' || CAST(l.users_total AS VARCHAR)
       || ', views ' || coalesce(CAST(a.views AS VARCHAR), 'n/a')
       || ', likes ' || coalesce(CAST(a.likes AS VARCHAR), 'n/a')
       || ', messages ' || coalesce(CAST(a.messages AS VARCHAR), 'n/a') || '.' AS text
FROM latest l LEFT JOIN activity a ON l.date = a.date
) headline
