-- Pooled CTR and distinct users of groups 1 and 2 per os, 2022-11-02 to 2022-11-08.
SELECT exp_group, os, users, likes, views, CASE WHEN views = 0 THEN NULL ELSE CAST(likes AS DOUBLE) / views END AS ctr
FROM (
    SELECT exp_group, os, CAST(count(DISTINCT user_id) AS BIGINT) AS users,
           CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
           CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views
    FROM feed_actions
    WHERE CAST(timezone('UTC', time) AS DATE) BETWEEN DATE '2022-11-02' AND DATE '2022-11-08' AND exp_group IN (1, 2)
    GROUP BY 1, 2
) t
