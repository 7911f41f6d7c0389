-- The alert run's metrics as six (metric, ts, value) series.
WITH
    f AS (
        SELECT timezone('UTC', to_timestamp(floor(epoch(time) / 900) * 900)) AS ts, CAST(count(DISTINCT user_id) AS BIGINT) AS feed_users,
    CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
    CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes
        FROM feed_actions WHERE time >= TIMESTAMPTZ '2022-12-13 00:00:00+00' AND time < TIMESTAMPTZ '2022-12-14 03:15:00+00'
        GROUP BY ALL
    ),
    m AS (
        SELECT timezone('UTC', to_timestamp(floor(epoch(time) / 900) * 900)) AS ts, CAST(count(DISTINCT user_id) AS BIGINT) AS message_users, CAST(count(*) AS BIGINT) AS messages
        FROM message_actions WHERE time >= TIMESTAMPTZ '2022-12-13 00:00:00+00' AND time < TIMESTAMPTZ '2022-12-14 03:15:00+00'
        GROUP BY ALL
    ),
    buckets AS (
        SELECT f.ts, feed_users, views, likes,
               CASE WHEN views = 0 THEN NULL ELSE CAST(likes AS DOUBLE) / views END AS ctr, message_users, messages
        FROM f JOIN m ON f.ts = m.ts
    ),
    series AS (
        SELECT 'feed_users' AS metric, ts, CAST(feed_users AS DOUBLE) AS value FROM buckets
        UNION ALL SELECT 'message_users' AS metric, ts, CAST(message_users AS DOUBLE) AS value FROM buckets
        UNION ALL SELECT 'views' AS metric, ts, CAST(views AS DOUBLE) AS value FROM buckets
        UNION ALL SELECT 'likes' AS metric, ts, CAST(likes AS DOUBLE) AS value FROM buckets
        UNION ALL SELECT 'ctr' AS metric, ts, CAST(ctr AS DOUBLE) AS value FROM buckets
        UNION ALL SELECT 'messages' AS metric, ts, CAST(messages AS DOUBLE) AS value FROM buckets
    )
SELECT metric, ts, value FROM series
