-- The feed report's outbox message for the run at 2022-12-14 11:00 UTC.
SELECT 'feed_daily' AS report, TIMESTAMP '2022-12-14 11:00:00' AS as_of, date, users, views, likes, ctr, text
FROM (
WITH kpis AS (
    SELECT date, users, views, likes, CASE WHEN views = 0 THEN NULL ELSE CAST(likes AS DOUBLE) / views END AS ctr
    FROM (
        SELECT CAST(timezone('UTC', time) AS DATE) AS date, CAST(count(DISTINCT user_id) AS BIGINT) AS users,
    CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
    CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes
        FROM feed_actions WHERE CAST(timezone('UTC', time) AS DATE) BETWEEN DATE '2022-12-07' AND DATE '2022-12-13'
        GROUP BY 1
    ) t
),
latest AS (SELECT * FROM kpis ORDER BY date DESC LIMIT 1),
shown AS (
    SELECT *, CASE WHEN ctr IS NULL OR isnan(ctr) THEN 'n/a' WHEN ctr <> 0 AND abs(ctr) < 1e-4 THEN printf('%.3e', ctr) ELSE regexp_replace(regexp_replace(CAST(CASE WHEN ctr = 0 THEN 0.0 ELSE round(ctr * pow(10.0, (3 - CAST(floor(log10(abs(ctr))) AS INTEGER)))) / pow(10.0, (3 - CAST(floor(log10(abs(ctr))) AS INTEGER))) END AS VARCHAR), '(\.\d*?)0+$', '\1'), '\.$', '') END AS ctr_text
    FROM latest
)
SELECT date, users, views, likes, ctr,
       'Feed report for ' || strftime(date, '%Y-%m-%d') || ': daily active users ' || CAST(users AS VARCHAR)
       || ', views ' || CAST(views AS VARCHAR) || ', likes ' || CAST(likes AS VARCHAR) || ', CTR ' || ctr_text || '.' AS text
FROM shown
) headline
