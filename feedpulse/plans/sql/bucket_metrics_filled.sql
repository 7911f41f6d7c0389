-- Every 15-minute bucket from 2022-12-13 00:00 to 2022-12-14 03:00 UTC, empty ones as zeros.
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
    grid AS (
        SELECT CAST(generate_series AS TIMESTAMP) AS ts
        FROM generate_series(TIMESTAMP '2022-12-13 00:00:00', TIMESTAMP '2022-12-14 03:00:00', INTERVAL 15 MINUTE)
    ),
    filled AS (
        SELECT g.ts, coalesce(f.feed_users, 0) AS feed_users, coalesce(f.views, 0) AS views, coalesce(f.likes, 0) AS likes,
               CASE WHEN coalesce(f.views, 0) = 0 THEN NULL ELSE CAST(f.likes AS DOUBLE) / f.views END AS ctr,
               coalesce(m.message_users, 0) AS message_users, coalesce(m.messages, 0) AS messages
        FROM grid g LEFT JOIN f ON g.ts = f.ts LEFT JOIN m ON g.ts = m.ts
    )
SELECT ts, feed_users, views, likes, ctr, message_users, messages FROM filled
