-- Active, new, returned and lost users of every day of the history.
WITH
    days AS (
        SELECT user_id, CAST(timezone('UTC', time) AS DATE) AS d FROM feed_actions
        UNION
        SELECT user_id, CAST(timezone('UTC', time) AS DATE) AS d FROM message_actions
    ),
    active AS (SELECT * FROM days WHERE d BETWEEN DATE '2022-10-24' AND DATE '2022-12-14'),
    dates AS (SELECT CAST(unnest(generate_series(DATE '2022-10-24', DATE '2022-12-14', INTERVAL 1 DAY)) AS DATE) AS date),
    per_user AS (
        SELECT date, user_id,
               bool_or(d = date) AS today,
               bool_or(d BETWEEN date - 6 AND date) AS week,
               bool_or(d BETWEEN date - 27 AND date) AS month,
               bool_or(d < date) AS before,
               bool_or(d BETWEEN date - 7 AND date - 1) AS week_before,
               bool_or(d = date - 7) AS week_ago
        FROM dates JOIN active ON d <= date
        GROUP BY ALL
    )
SELECT dates.date,
       count(*) FILTER (WHERE today) AS dau,
       count(*) FILTER (WHERE week) AS wau,
       count(*) FILTER (WHERE month) AS mau,
       count(*) FILTER (WHERE today AND NOT before) AS new_users,
       count(*) FILTER (WHERE today AND before AND NOT week_before) AS returned_users,
       count(*) FILTER (WHERE week_ago AND NOT week) AS lost_users
FROM dates LEFT JOIN per_user ON per_user.date = dates.date
GROUP BY ALL
