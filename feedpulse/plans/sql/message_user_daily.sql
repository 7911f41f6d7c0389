-- Sent and received counters per user on 2022-12-13, keeping recipients who did not send.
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
    )
SELECT coalesce(s.user_id, r.user_id) AS user_id, coalesce(s.event_date, r.event_date) AS event_date,
       s.os, s.gender, s.age,
       CAST(coalesce(s.messages_sent, 0) AS BIGINT) AS messages_sent, CAST(coalesce(s.users_sent, 0) AS BIGINT) AS users_sent,
       CAST(coalesce(r.messages_received, 0) AS BIGINT) AS messages_received,
       CAST(coalesce(r.users_received, 0) AS BIGINT) AS users_received
FROM sent s FULL JOIN received r ON s.user_id = r.user_id AND s.event_date = r.event_date
