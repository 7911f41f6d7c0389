-- Messages received and distinct senders per recipient on 2022-12-13 UTC.
SELECT receiver_id AS user_id, CAST(timezone('UTC', time) AS DATE) AS event_date,
       CAST(count(*) AS BIGINT) AS messages_received, CAST(count(DISTINCT user_id) AS BIGINT) AS users_received
FROM message_actions
WHERE CAST(timezone('UTC', time) AS DATE) BETWEEN DATE '2022-12-13' AND DATE '2022-12-13' AND receiver_id IS NOT NULL
GROUP BY ALL
