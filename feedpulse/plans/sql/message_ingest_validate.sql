-- Message rows that break a rule, with the first rule broken.
SELECT user_id, receiver_id, timezone('UTC', time) AS time, os, gender, age, timezone('UTC', inserted_at) AS inserted_at, reason
FROM (
    SELECT *, CASE
        WHEN receiver_id IS NULL THEN 'no_receiver'
        WHEN time < TIMESTAMPTZ '2000-01-01 00:00:00+00' THEN 'unset_time'
        WHEN time > inserted_at THEN 'future_time'
    END AS reason
    FROM message_actions
) t
WHERE reason IS NOT NULL
