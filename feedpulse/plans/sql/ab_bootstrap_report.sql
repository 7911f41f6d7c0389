-- Pooled CTR per group of experiment 102 (2022-11-02 to 2022-11-08, groups 1 and 2) with a message line.
WITH
    units AS (
        SELECT exp_group, user_id,
               CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
               CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views
        FROM feed_actions
        WHERE CAST(timezone('UTC', time) AS DATE) BETWEEN DATE '2022-11-02' AND DATE '2022-11-08' AND exp_group IN (1, 2)
        GROUP BY ALL
    ),
    pooled AS (
        SELECT exp_group, CAST(count(*) AS BIGINT) AS users, CAST(sum(likes) AS BIGINT) AS likes, CAST(sum(views) AS BIGINT) AS views,
               CASE WHEN sum(views) = 0 THEN NULL ELSE CAST(sum(likes) AS DOUBLE) / sum(views) END AS ctr
        FROM units GROUP BY exp_group
    )
SELECT CAST(102 AS BIGINT) AS experiment_id, exp_group, users, likes, views, ctr,
       'Pooled CTR of group ' || CAST(exp_group AS VARCHAR) || ': ' || CASE WHEN ctr IS NULL OR isnan(ctr) THEN 'n/a' WHEN ctr <> 0 AND abs(ctr) < 1e-4 THEN printf('%.2e', ctr) ELSE regexp_replace(regexp_replace(CAST(CASE WHEN ctr = 0 THEN 0.0 ELSE round(ctr * pow(10.0, (2 - CAST(floor(log10(abs(ctr))) AS INTEGER)))) / pow(10.0, (2 - CAST(floor(log10(abs(ctr))) AS INTEGER))) END AS VARCHAR), '(\.\d*?)0+$', '\1'), '\.$', '') END AS text
FROM pooled
