-- Feed KPIs per day from 2022-12-07 to 2022-12-13.
SELECT date, users, views, likes, CASE WHEN views = 0 THEN NULL ELSE CAST(likes AS DOUBLE) / views END AS ctr
FROM (
    SELECT CAST(timezone('UTC', time) AS DATE) AS date, CAST(count(DISTINCT user_id) AS BIGINT) AS users,
    CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
    CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes
    FROM feed_actions WHERE CAST(timezone('UTC', time) AS DATE) BETWEEN DATE '2022-12-07' AND DATE '2022-12-13'
    GROUP BY 1
) t
