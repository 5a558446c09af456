-- Posts whose stored counters disagree with the delivered votes and answers.
-- uses: posts_with_vote_totals
SELECT * FROM (
    SELECT id AS post_id, score AS stored_score, upvotes - downvotes AS counted_score, answer_count AS stored_answers,
           (SELECT count(*) FROM current_posts WHERE post_type_id = 2 AND parent_id = post.id) AS counted_answers
    FROM posts_with_vote_totals AS post
)
WHERE stored_score <> counted_score OR stored_answers <> counted_answers
