-- Two-stage verdicts of every bucket of the whole history.
WITH
    f AS (
        SELECT timezone('UTC', to_timestamp(floor(epoch(time) / 900) * 900)) AS ts, CAST(count(DISTINCT user_id) AS BIGINT) AS feed_users,
    CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
    CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes
        FROM feed_actions WHERE time >= TIMESTAMPTZ '2022-10-24 00:00:00+00' AND time < TIMESTAMPTZ '2022-12-15 00:00:00+00'
        GROUP BY ALL
    ),
    m AS (
        SELECT timezone('UTC', to_timestamp(floor(epoch(time) / 900) * 900)) AS ts, CAST(count(DISTINCT user_id) AS BIGINT) AS message_users, CAST(count(*) AS BIGINT) AS messages
        FROM message_actions WHERE time >= TIMESTAMPTZ '2022-10-24 00:00:00+00' AND time < TIMESTAMPTZ '2022-12-15 00:00:00+00'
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
    ),
    quart AS (
        SELECT *,
               CASE WHEN count(value) OVER w5 = 5 THEN quantile_cont(value, 0.25) OVER w5 END AS q25,
               CASE WHEN count(value) OVER w5 = 5 THEN quantile_cont(value, 0.75) OVER w5 END AS q75,
               count(value) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS c_recent,
               count(value) OVER (w ROWS BETWEEN 98 PRECEDING AND 94 PRECEDING) AS c_earlier,
               list(value) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS l_recent,
               list(value) OVER (w ROWS BETWEEN 98 PRECEDING AND 94 PRECEDING) AS l_earlier,
               lag(value, 1) OVER w AS prev_value,
               lag(value, 96) OVER w AS day_value
        FROM series
        WINDOW w AS (PARTITION BY metric ORDER BY ts), w5 AS (PARTITION BY metric ORDER BY ts ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
    ),
    fences AS (
        SELECT *, q75 + 3 * (q75 - q25) AS raw_up, q25 - 3 * (q75 - q25) AS raw_low,
               CASE WHEN c_recent = 5 AND c_earlier = 5 THEN list_avg(list_concat(l_recent, l_earlier)) END AS s_mean,
               CASE WHEN c_recent = 5 AND c_earlier = 5 THEN list_aggregate(list_concat(l_recent, l_earlier), 'stddev_pop') END AS s_sigma
        FROM quart
    ),
    bands AS (
        SELECT *,
               avg(raw_low) OVER (PARTITION BY metric ORDER BY ts ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS low,
               avg(raw_up) OVER (PARTITION BY metric ORDER BY ts ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS up,
               s_mean - 3 * s_sigma AS s_low, s_mean + 3 * s_sigma AS s_up
        FROM fences
    ),
    verdicts AS (
        SELECT *,
               coalesce(round(value, 9) > round(up, 9) OR round(value, 9) < round(low, 9), false) AS iqr_anomaly,
               coalesce(round(value, 9) > round(s_up, 9) OR round(value, 9) < round(s_low, 9), false) AS seasonal_anomaly,
               max(ts) OVER (PARTITION BY metric) AS last_ts
        FROM bands
    ),
    fired AS (
        SELECT *, CASE WHEN iqr_anomaly THEN 'iqr' ELSE 'seasonal' END AS detector,
               CASE WHEN iqr_anomaly THEN prev_value ELSE day_value END AS compared_to
        FROM verdicts WHERE iqr_anomaly OR seasonal_anomaly
    )
SELECT metric, ts, detector, value, compared_to, CASE WHEN compared_to = 0 OR compared_to IS NULL THEN NULL ELSE abs(1 - value / compared_to) END AS deviation FROM fired
