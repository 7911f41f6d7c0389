-- Smallest detectable change of two user metrics for run lengths of 1 to 28 days.
WITH
    lengths AS (SELECT CAST(unnest(range(1, 29)) AS INTEGER) AS days),
    units AS (
        SELECT days, user_id,
               count(*) FILTER (WHERE action = 'like') AS likes, count(*) FILTER (WHERE action = 'view') AS views
        FROM lengths JOIN feed_actions
          ON CAST(timezone('UTC', time) AS DATE) BETWEEN DATE '2022-12-14' - days AND DATE '2022-12-13'
        WHERE exp_group = 0
        GROUP BY ALL
    ),
    series AS (
        SELECT 'ctr' AS metric, days, CASE WHEN views > 0 THEN likes / CAST(views AS DOUBLE) END AS value FROM units
        UNION ALL SELECT 'likes', days, CAST(likes AS DOUBLE) FROM units
    ),
    figures AS (
        SELECT g.metric, g.days, count(value) AS users, avg(value) AS mean,
               CASE WHEN count(value) > 1 THEN var_samp(value) END AS variance
        FROM (SELECT days, unnest(['ctr', 'likes']) AS metric FROM lengths) g
        LEFT JOIN series ON series.metric = g.metric AND series.days = g.days
        GROUP BY ALL
    )
SELECT *, (1.959964 + 0.841621) * sqrt(2 * variance / users) AS detectable,
       CASE WHEN mean <> 0 THEN (1.959964 + 0.841621) * sqrt(2 * variance / users) / mean END AS relative
FROM figures
