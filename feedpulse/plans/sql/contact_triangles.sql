-- Contacts of each user, and the pairs of them that are contacts too.
WITH edges AS (
    SELECT DISTINCT user_id AS a, receiver_id AS b FROM message_actions WHERE receiver_id <> user_id
    UNION
    SELECT DISTINCT receiver_id, user_id FROM message_actions WHERE receiver_id <> user_id
), counted AS (
    SELECT a AS user_id, count(*) AS contacts FROM edges GROUP BY a
), closed AS (
    SELECT x.a AS user_id, count(*) AS triangles
    FROM edges x JOIN edges y ON y.a = x.b JOIN edges z ON z.a = y.b AND z.b = x.a
    WHERE x.b < y.b
    GROUP BY x.a
)
SELECT user_id, contacts, coalesce(triangles, 0) AS triangles,
       coalesce(triangles, 0) * 2 / nullif(contacts * (contacts - 1), 0) AS clustering
FROM counted LEFT JOIN closed USING (user_id)
