-- Pooled CTR of groups 1 and 2 from 2022-11-02 to 2022-11-08.
WITH
    units AS (
        SELECT exp_group, user_id,
               CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
               CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views
        FROM feed_actions
        WHERE CAST(timezone('UTC', time) AS DATE) BETWEEN DATE '2022-11-02' AND DATE '2022-11-08' AND exp_group IN (1, 2)
        GROUP BY ALL
    )
SELECT exp_group, CAST(count(*) AS BIGINT) AS users, CAST(sum(likes) AS BIGINT) AS likes, CAST(sum(views) AS BIGINT) AS views,
       CASE WHEN sum(views) = 0 THEN NULL ELSE CAST(sum(likes) AS DOUBLE) / sum(views) END AS ctr
FROM units GROUP BY exp_group
