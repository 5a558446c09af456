-- Each question with its answers, waiting times and vote balances.
-- uses: posts_with_vote_totals
WITH pairs AS (
    SELECT question.id AS question_id, answer.id AS answer_id, answer.id = question.accepted_answer_id AS is_accepted,
           floor((epoch_us(answer.creation_date) - epoch_us(question.creation_date)) / 1000000)::BIGINT AS wait,
           question.upvotes - question.downvotes AS question_net, answer.upvotes - answer.downvotes AS answer_net
    FROM posts_with_vote_totals AS question
    LEFT JOIN posts_with_vote_totals AS answer ON answer.parent_id = question.id AND answer.post_type_id = 2
    WHERE question.post_type_id = 1
)
SELECT question_id, count(answer_id) AS answers, min(wait) AS first_answer_seconds,
       min(wait) FILTER (is_accepted) AS accepted_seconds, question_net,
       ifnull(sum(answer_net), 0)::BIGINT AS answers_net
FROM pairs
GROUP BY ALL
