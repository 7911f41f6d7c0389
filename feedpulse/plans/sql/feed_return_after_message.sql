-- Feed rows of each message's receiver in the 30 minutes before and after it.
WITH sent AS (
    SELECT DISTINCT user_id, receiver_id, time
    FROM message_actions
    WHERE time >= TIMESTAMPTZ '2022-10-24 00:00:00+00' AND time < TIMESTAMPTZ '2022-12-15 00:00:00+00'
      AND receiver_id <> user_id
), counted AS (
    SELECT m.user_id, m.receiver_id, m.time,
           count(f.time) FILTER (f.time < m.time) AS actions_before,
           count(f.time) FILTER (f.time > m.time) AS actions_after
    FROM sent m
    LEFT JOIN feed_actions f
      ON f.user_id = m.receiver_id
     AND f.time BETWEEN m.time - INTERVAL 30 MINUTE AND m.time + INTERVAL 30 MINUTE
    GROUP BY m.user_id, m.receiver_id, m.time
)
SELECT *, actions_before = 0 AND actions_after > 0 AS returned FROM counted
