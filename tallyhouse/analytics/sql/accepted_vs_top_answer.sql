-- Questions with an answer that has more net votes than the accepted one.
-- uses: posts_with_vote_totals
WITH answers AS (SELECT id, parent_id, upvotes - downvotes AS net FROM posts_with_vote_totals WHERE post_type_id = 2)
SELECT question.id AS question_id, accepted.id AS accepted_id, accepted.net AS accepted_net,
       first(better.id ORDER BY better.net DESC, better.id) AS top_id, max(better.net) AS top_net,
       count(*) AS better_answers
FROM current_posts AS question
JOIN answers AS accepted ON accepted.id = question.accepted_answer_id AND accepted.parent_id = question.id
JOIN answers AS better ON better.parent_id = question.id AND better.net > accepted.net
WHERE question.post_type_id = 1
GROUP BY ALL
