-- The slices of 2022-12-13 with received messages credited to every active user.
WITH
    feed AS (
        SELECT user_id, CAST(timezone('UTC', time) AS DATE) AS event_date, os, gender, age,
               count(*) FILTER (WHERE action = 'view') AS views,
               count(*) FILTER (WHERE action = 'like') AS likes
        FROM feed_actions WHERE CAST(timezone('UTC', time) AS DATE) BETWEEN DATE '2022-12-13' AND DATE '2022-12-13'
        GROUP BY ALL
    ),
    sent AS (
        SELECT user_id, CAST(timezone('UTC', time) AS DATE) AS event_date, os, gender, age,
               count(*) AS messages_sent, count(DISTINCT receiver_id) AS users_sent
        FROM message_actions WHERE CAST(timezone('UTC', time) AS DATE) BETWEEN DATE '2022-12-13' AND DATE '2022-12-13'
        GROUP BY ALL
    ),
    received AS (
        SELECT receiver_id AS user_id, CAST(timezone('UTC', time) AS DATE) AS event_date,
               count(*) AS messages_received, count(DISTINCT user_id) AS users_received
        FROM message_actions WHERE CAST(timezone('UTC', time) AS DATE) BETWEEN DATE '2022-12-13' AND DATE '2022-12-13' AND receiver_id IS NOT NULL
        GROUP BY ALL
    ),
    active AS (
        SELECT coalesce(f.user_id, s.user_id) AS user_id, coalesce(f.event_date, s.event_date) AS event_date,
               coalesce(f.os, s.os) AS os, coalesce(f.gender, s.gender) AS gender, coalesce(f.age, s.age) AS age,
               coalesce(f.views, 0) AS views, coalesce(f.likes, 0) AS likes,
               coalesce(s.messages_sent, 0) AS messages_sent, coalesce(s.users_sent, 0) AS users_sent
        FROM feed f FULL JOIN sent s
          ON f.user_id = s.user_id AND f.event_date = s.event_date AND f.os IS NOT DISTINCT FROM s.os
         AND f.gender IS NOT DISTINCT FROM s.gender AND f.age IS NOT DISTINCT FROM s.age
    ),
    activity AS (
        SELECT a.user_id, a.event_date, a.os, a.gender, a.age,
               CAST(a.views AS BIGINT) AS views, CAST(a.likes AS BIGINT) AS likes,
               CAST(coalesce(r.messages_received, 0) AS BIGINT) AS messages_received,
               CAST(a.messages_sent AS BIGINT) AS messages_sent,
               CAST(coalesce(r.users_received, 0) AS BIGINT) AS users_received,
               CAST(a.users_sent AS BIGINT) AS users_sent
        FROM active a LEFT JOIN received r ON a.user_id = r.user_id AND a.event_date = r.event_date
    ),
    kept AS (SELECT * FROM activity WHERE os IS NOT NULL)
SELECT event_date, 'os' AS dimension, os AS dimension_value, CAST(sum(views) AS INTEGER) AS views, CAST(sum(likes) AS INTEGER) AS likes, CAST(sum(messages_received) AS INTEGER) AS messages_received, CAST(sum(messages_sent) AS INTEGER) AS messages_sent, CAST(sum(users_received) AS INTEGER) AS users_received, CAST(sum(users_sent) AS INTEGER) AS users_sent
FROM kept GROUP BY event_date, os
UNION ALL
SELECT event_date, 'gender', CASE gender WHEN 0 THEN 'female' WHEN 1 THEN 'male' ELSE CAST(gender AS VARCHAR) END, CAST(sum(views) AS INTEGER) AS views, CAST(sum(likes) AS INTEGER) AS likes, CAST(sum(messages_received) AS INTEGER) AS messages_received, CAST(sum(messages_sent) AS INTEGER) AS messages_sent, CAST(sum(users_received) AS INTEGER) AS users_received, CAST(sum(users_sent) AS INTEGER) AS users_sent
FROM kept GROUP BY event_date, gender
UNION ALL
SELECT event_date, 'age', CAST(age AS VARCHAR), CAST(sum(views) AS INTEGER) AS views, CAST(sum(likes) AS INTEGER) AS likes, CAST(sum(messages_received) AS INTEGER) AS messages_received, CAST(sum(messages_sent) AS INTEGER) AS messages_sent, CAST(sum(users_received) AS INTEGER) AS users_received, CAST(sum(users_sent) AS INTEGER) AS users_sent
FROM kept GROUP BY event_date, age
