-- Share of each day's new users active again on every later day.
WITH
    days AS (
        SELECT user_id, CAST(timezone('UTC', time) AS DATE) AS d FROM feed_actions
        UNION
        SELECT user_id, CAST(timezone('UTC', time) AS DATE) AS d FROM message_actions
    ),
    active AS (SELECT * FROM days WHERE d BETWEEN DATE '2022-10-24' AND DATE '2022-12-14'),
    firsts AS (SELECT user_id, min(d) AS cohort_date FROM active GROUP BY ALL),
    cohorts AS (SELECT cohort_date, count(*) AS cohort_users FROM firsts GROUP BY ALL),
    grid AS (
        SELECT cohort_date, cohort_users, CAST(unnest(range(0, DATE '2022-12-14' - cohort_date + 1)) AS INTEGER) AS day_number FROM cohorts
    ),
    back AS (SELECT cohort_date, d - cohort_date AS day_number, count(*) AS users FROM active JOIN firsts USING (user_id) GROUP BY ALL)
SELECT grid.cohort_date, grid.day_number, cohort_users, coalesce(users, 0) AS active_users,
       coalesce(users, 0) / CAST(cohort_users AS DOUBLE) AS retention
FROM grid LEFT JOIN back ON back.cohort_date = grid.cohort_date AND back.day_number = grid.day_number
