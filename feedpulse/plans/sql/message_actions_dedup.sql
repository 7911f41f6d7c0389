-- One row per distinct message, with its earliest load time.
SELECT user_id, receiver_id, timezone('UTC', time) AS time, os, gender, age, timezone('UTC', min(inserted_at)) AS inserted_at
FROM message_actions
GROUP BY user_id, receiver_id, time, os, gender, age
