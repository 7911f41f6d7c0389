-- Accounts with at least 5% of a log's rows in a 15-minute bucket or a UTC day.
WITH rows AS (
    SELECT 'feed' AS log, user_id, time FROM feed_actions
    UNION ALL
    SELECT 'messages', user_id, time FROM message_actions
), periods AS (
    SELECT log, unnest(['bucket', 'day']) AS period, user_id,
           unnest([time_bucket(INTERVAL 15 MINUTE, time), date_trunc('day', time)]) AS start
    FROM rows
    WHERE time >= TIMESTAMPTZ '2022-10-24 00:00:00+00' AND time < TIMESTAMPTZ '2022-12-15 00:00:00+00'
), accounts AS (
    SELECT log, period, start, user_id, count(*) AS account_rows FROM periods GROUP BY ALL
), shares AS (
    SELECT log, period, start, user_id, CAST(sum(account_rows) OVER (PARTITION BY log, period, start) AS BIGINT) AS total_rows, account_rows
    FROM accounts
)
SELECT *, account_rows / total_rows AS share FROM shares WHERE account_rows / total_rows >= 0.05
