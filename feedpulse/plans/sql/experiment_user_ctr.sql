-- The unit table of every complete experiment in the registry.
WITH
    registry AS (
        SELECT experiment_id, start_date, end_date, control_group, treatment_group, kind
        FROM experiments
        WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND control_group IS NOT NULL AND treatment_group IS NOT NULL
    ),
    exp_units AS (
        SELECT r.experiment_id, a.exp_group, a.user_id,
               CAST(count(*) FILTER (WHERE a.action = 'like') AS BIGINT) AS likes,
               CAST(count(*) FILTER (WHERE a.action = 'view') AS BIGINT) AS views
        FROM feed_actions a
        JOIN registry r ON a.exp_group IN (r.control_group, r.treatment_group)
         AND CAST(timezone('UTC', a.time) AS DATE) BETWEEN r.start_date AND r.end_date
        GROUP BY ALL
    )
SELECT experiment_id, exp_group, user_id, likes, views, CASE WHEN views = 0 THEN NULL ELSE CAST(likes AS DOUBLE) / views END AS ctr FROM exp_units
