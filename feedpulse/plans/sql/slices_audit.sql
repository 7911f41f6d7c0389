-- Each day's six counters from all rows and from the rows present when the nightly load ran.
WITH
    runs AS (SELECT unnest(['loaded', 'complete']) AS run),
    f AS (
        SELECT run, a.*, CAST(timezone('UTC', time) AS DATE) AS d FROM feed_actions a, runs
        WHERE run = 'complete' OR timezone('UTC', inserted_at) < CAST(timezone('UTC', time) AS DATE) + INTERVAL 47 HOUR
    ),
    m AS (
        SELECT run, a.*, CAST(timezone('UTC', time) AS DATE) AS d FROM message_actions a, runs
        WHERE run = 'complete' OR timezone('UTC', inserted_at) < CAST(timezone('UTC', time) AS DATE) + INTERVAL 47 HOUR
    ),
    feed AS (
        SELECT run, d, count(*) FILTER (WHERE action = 'view') AS views, count(*) FILTER (WHERE action = 'like') AS likes
        FROM f WHERE os IS NOT NULL GROUP BY ALL
    ),
    sent AS (
        SELECT run, d, user_id, os, gender, age, count(*) AS messages_sent, count(DISTINCT receiver_id) AS users_sent
        FROM m WHERE os IS NOT NULL GROUP BY ALL
    ),
    received AS (
        SELECT run, d, receiver_id AS user_id, count(*) AS messages_received, count(DISTINCT user_id) AS users_received
        FROM m WHERE receiver_id IS NOT NULL GROUP BY ALL
    ),
    message AS (
        SELECT run, d, sum(messages_received) AS messages_received, sum(messages_sent) AS messages_sent,
               sum(users_received) AS users_received, sum(users_sent) AS users_sent
        FROM sent LEFT JOIN received USING (run, d, user_id) GROUP BY ALL
    ),
    counted AS (
        SELECT run, d, 'views' AS counter, views AS n FROM feed
        UNION ALL SELECT run, d, 'likes', likes FROM feed
        UNION ALL SELECT run, d, 'messages_received', messages_received FROM message
        UNION ALL SELECT run, d, 'messages_sent', messages_sent FROM message
        UNION ALL SELECT run, d, 'users_received', users_received FROM message
        UNION ALL SELECT run, d, 'users_sent', users_sent FROM message
    ),
    grid AS (
        SELECT CAST(unnest(generate_series(DATE '2022-10-24', DATE '2022-12-14', INTERVAL 1 DAY)) AS DATE) AS event_date, counter
        FROM (SELECT unnest(['views', 'likes', 'messages_received', 'messages_sent', 'users_received', 'users_sent']) AS counter)
    ),
    sums AS (
        SELECT event_date, grid.counter,
               CAST(coalesce(sum(n) FILTER (WHERE run = 'loaded'), 0) AS BIGINT) AS loaded,
               CAST(coalesce(sum(n) FILTER (WHERE run = 'complete'), 0) AS BIGINT) AS complete
        FROM grid LEFT JOIN counted ON d = event_date AND counted.counter = grid.counter GROUP BY ALL
    )
SELECT event_date, counter, loaded, complete,
       CASE WHEN complete <> 0 THEN 1 - loaded / CAST(complete AS DOUBLE) END AS missing_share
FROM sums
