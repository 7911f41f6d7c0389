-- Periods in which a user's latest known platform, gender and age do not change.
WITH moments AS (
    SELECT user_id, time, max(os) AS os, max(gender) AS gender, max(age) AS age
    FROM (SELECT user_id, time, os, gender, age FROM feed_actions
          UNION ALL
          SELECT user_id, time, os, gender, age FROM message_actions)
    WHERE time >= TIMESTAMPTZ '2022-10-24 00:00:00+00' AND time < TIMESTAMPTZ '2022-12-15 00:00:00+00'
    GROUP BY user_id, time
), known AS (
    SELECT user_id, time,
           last_value(os IGNORE NULLS) OVER w AS os,
           last_value(gender IGNORE NULLS) OVER w AS gender,
           last_value(age IGNORE NULLS) OVER w AS age
    FROM moments
    WINDOW w AS (PARTITION BY user_id ORDER BY time)
), compared AS (
    SELECT *, row(os, gender, age) IS DISTINCT FROM lag(row(os, gender, age)) OVER (PARTITION BY user_id ORDER BY time) AS changed
    FROM known
)
SELECT user_id, time AS valid_from, lead(time) OVER (PARTITION BY user_id ORDER BY time) AS valid_to, os, gender, age
FROM compared
WHERE changed
