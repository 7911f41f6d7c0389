-- One row per distinct feed event, with its earliest load time.
SELECT user_id, timezone('UTC', time) AS time, action, os, gender, age, exp_group, timezone('UTC', min(inserted_at)) AS inserted_at
FROM feed_actions
GROUP BY user_id, time, action, os, gender, age, exp_group
