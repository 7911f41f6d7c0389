-- Feed-only, messenger-only and both-service users per day, 2022-12-07 to 2022-12-13.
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
    )
SELECT date, app, users FROM segments
