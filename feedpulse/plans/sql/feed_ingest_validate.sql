-- Feed rows that break a rule, with the first rule broken.
SELECT user_id, timezone('UTC', time) AS time, action, os, gender, age, exp_group, timezone('UTC', inserted_at) AS inserted_at, reason
FROM (
    SELECT *, CASE
        WHEN action IS NULL OR action NOT IN ('view', 'like') THEN 'bad_action'
        WHEN time < TIMESTAMPTZ '2000-01-01 00:00:00+00' THEN 'unset_time'
        WHEN time > inserted_at THEN 'future_time'
    END AS reason
    FROM feed_actions
) t
WHERE reason IS NOT NULL
