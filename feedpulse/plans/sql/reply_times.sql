-- Each message with the first strictly later one back from its receiver; equal messages are one.
WITH sent AS (
    SELECT DISTINCT user_id, receiver_id, time
    FROM message_actions
    WHERE time >= TIMESTAMPTZ '2022-10-24 00:00:00+00' AND time < TIMESTAMPTZ '2022-12-15 00:00:00+00'
      AND receiver_id <> user_id
)
SELECT m.user_id, m.receiver_id, m.time, min(a.time) AS reply_time,
       (epoch_us(min(a.time)) - epoch_us(m.time)) / 1e6 AS wait_seconds
FROM sent m
LEFT JOIN sent a ON a.user_id = m.receiver_id AND a.receiver_id = m.user_id AND a.time > m.time
GROUP BY m.user_id, m.receiver_id, m.time
