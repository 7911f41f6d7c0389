-- Linearized likes of groups 1 and 2 with the control (group 1) pooled CTR.
WITH
    units AS (
        SELECT exp_group, user_id,
               CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
               CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views
        FROM feed_actions
        WHERE CAST(timezone('UTC', time) AS DATE) BETWEEN DATE '2022-11-02' AND DATE '2022-11-08' AND exp_group IN (1, 2)
        GROUP BY ALL
    ),
    control AS (
        SELECT CASE WHEN sum(views) = 0 THEN NULL ELSE CAST(sum(likes) AS DOUBLE) / sum(views) END AS control_ctr
        FROM units WHERE exp_group = 1
    )
SELECT exp_group, user_id, likes, views, CASE WHEN views = 0 THEN NULL ELSE CAST(likes AS DOUBLE) / views END AS ctr, likes - views * control_ctr AS linearized_likes
FROM units, control
