-- The six 15-minute metrics from 2022-12-13 00:00 to 2022-12-14 03:15 UTC, buckets in both logs.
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
    )
SELECT ts, feed_users, views, likes, ctr, message_users, messages FROM buckets
