-- Messages sent and distinct recipients per sender row key on 2022-12-13 UTC.
SELECT user_id, CAST(timezone('UTC', time) AS DATE) AS event_date, os, gender, age,
       CAST(count(*) AS BIGINT) AS messages_sent, CAST(count(DISTINCT receiver_id) AS BIGINT) AS users_sent
FROM message_actions
WHERE CAST(timezone('UTC', time) AS DATE) BETWEEN DATE '2022-12-13' AND DATE '2022-12-13'
GROUP BY ALL
