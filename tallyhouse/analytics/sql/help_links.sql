-- How many answers each user got from each other user.
-- uses: current_posts
SELECT question.owner_user_id AS asker, answer.owner_user_id AS answerer, count(*) AS weight
FROM current_posts AS question JOIN current_posts AS answer ON answer.parent_id = question.id
WHERE question.post_type_id = 1 AND answer.post_type_id = 2 AND asker <> answerer AND -1 NOT IN (asker, answerer)
GROUP BY ALL
