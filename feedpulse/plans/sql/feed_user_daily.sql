-- Views and likes per (user, date, os, gender, age) on 2022-12-13 UTC.
SELECT user_id, CAST(timezone('UTC', time) AS DATE) AS event_date, os, gender, age,
       CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
       CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes
FROM feed_actions
WHERE CAST(timezone('UTC', time) AS DATE) BETWEEN DATE '2022-12-13' AND DATE '2022-12-13'
GROUP BY ALL
