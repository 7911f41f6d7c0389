-- Newcomers of each date who like a post, and then write a message, within 168 hours of their first view.
WITH feed AS (
    SELECT * FROM feed_actions
    WHERE time >= TIMESTAMPTZ '2022-10-24 00:00:00+00' AND time < TIMESTAMPTZ '2022-12-15 00:00:00+00'
), sent AS (
    SELECT * FROM message_actions
    WHERE time >= TIMESTAMPTZ '2022-10-24 00:00:00+00' AND time < TIMESTAMPTZ '2022-12-15 00:00:00+00'
), first_views AS (
    SELECT user_id, min(time) AS viewed FROM feed WHERE action = 'view' GROUP BY user_id
), first_likes AS (
    SELECT user_id, viewed, min(time) AS liked
    FROM feed JOIN first_views USING (user_id)
    WHERE action = 'like' AND time BETWEEN viewed AND viewed + INTERVAL 168 HOUR
    GROUP BY ALL
), writers AS (
    SELECT DISTINCT user_id
    FROM sent JOIN first_likes USING (user_id)
    WHERE time BETWEEN liked AND viewed + INTERVAL 168 HOUR
)
SELECT CAST(timezone('UTC', v.viewed) AS DATE) AS cohort_date,
       count(*) AS viewed, count(l.liked) AS liked, count(w.user_id) AS messaged,
       median((epoch_us(l.liked) - epoch_us(l.viewed)) / 3600000000.0) AS median_hours_to_like
FROM first_views v LEFT JOIN first_likes l USING (user_id) LEFT JOIN writers w USING (user_id)
GROUP BY ALL
