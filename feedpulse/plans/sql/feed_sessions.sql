-- Visits: a user's feed rows at most 30 minutes apart on one UTC date.
WITH rows AS (
    SELECT user_id, time, action, CAST(time AT TIME ZONE 'UTC' AS DATE) AS date
    FROM feed_actions
    WHERE time >= TIMESTAMPTZ '2022-10-24 00:00:00+00' AND time < TIMESTAMPTZ '2022-12-15 00:00:00+00'
), marked AS (
    SELECT *, coalesce(time - lag(time) OVER (PARTITION BY user_id, date ORDER BY time) > INTERVAL 30 MINUTE, true) AS begins
    FROM rows
), numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY user_id, date ORDER BY time) AS session
    FROM marked
)
SELECT user_id, min(time) AS session_start, max(time) AS session_end,
       (epoch_us(max(time)) - epoch_us(min(time))) / 1e6 AS duration_seconds,
       count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes
FROM numbered
GROUP BY user_id, date, session
