-- Messages and pairs of people between the attribute values that both had at the time.
WITH sent AS (
    SELECT user_id, receiver_id, time FROM message_actions
    WHERE time >= TIMESTAMPTZ '2022-10-24 00:00:00+00' AND time < TIMESTAMPTZ '2022-12-15 00:00:00+00'
), moments AS (
    SELECT user_id, time, max(os) AS os, max(gender) AS gender, max(age) AS age
    FROM (SELECT user_id, time, os, gender, age FROM feed_actions
          UNION ALL
          SELECT user_id, time, os, gender, age FROM message_actions)
    WHERE time >= TIMESTAMPTZ '2022-10-24 00:00:00+00' AND time < TIMESTAMPTZ '2022-12-15 00:00:00+00'
    GROUP BY user_id, time
), known AS (
    SELECT user_id, time,
           last_value(os IGNORE NULLS) OVER w AS os,
           CASE last_value(gender IGNORE NULLS) OVER w WHEN 0 THEN 'female' WHEN 1 THEN 'male'
                ELSE CAST(last_value(gender IGNORE NULLS) OVER w AS VARCHAR) END AS gender,
           CAST(last_value(age IGNORE NULLS) OVER w AS VARCHAR) AS age
    FROM moments
    WINDOW w AS (PARTITION BY user_id ORDER BY time)
), placed AS (
    SELECT sent.user_id, sent.receiver_id, s.os AS os1, s.gender AS gender1, s.age AS age1, r.os AS os2, r.gender AS gender2, r.age AS age2
    FROM sent
    ASOF LEFT JOIN known s ON s.user_id = sent.user_id AND s.time <= sent.time
    ASOF LEFT JOIN known r ON r.user_id = sent.receiver_id AND r.time <= sent.time
    WHERE sent.receiver_id IS NOT NULL
), sides AS (
    SELECT 'os' AS dimension, os1 AS sender_value, os2 AS receiver_value, user_id, receiver_id FROM placed
    UNION ALL SELECT 'gender', gender1, gender2, user_id, receiver_id FROM placed
    UNION ALL SELECT 'age', age1, age2, user_id, receiver_id FROM placed
)
SELECT dimension, sender_value, receiver_value, count(*) AS messages, count(DISTINCT (user_id, receiver_id)) AS pairs
FROM sides
GROUP BY ALL
