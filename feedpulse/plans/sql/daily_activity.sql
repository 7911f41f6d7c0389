-- Views, likes and messages per day seen in both logs, 2022-12-07 to 2022-12-13.
WITH
    activity AS (
        SELECT f.date, f.views, f.likes, m.messages
        FROM (SELECT CAST(timezone('UTC', time) AS DATE) AS date,
    CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
    CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes FROM feed_actions WHERE CAST(timezone('UTC', time) AS DATE) BETWEEN DATE '2022-12-07' AND DATE '2022-12-13' GROUP BY 1) f
        JOIN (SELECT CAST(timezone('UTC', time) AS DATE) AS date, CAST(count(*) AS BIGINT) AS messages
              FROM message_actions WHERE CAST(timezone('UTC', time) AS DATE) BETWEEN DATE '2022-12-07' AND DATE '2022-12-13' GROUP BY 1) m ON f.date = m.date
    )
SELECT date, views, likes, messages FROM activity
