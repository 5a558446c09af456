-- The five authors with the most net votes on their answers in each tag.
-- uses: question_tags, posts_with_vote_totals
WITH earned AS (
    SELECT tag, owner_user_id AS user_id, count(*) AS answers, sum(upvotes - downvotes)::BIGINT AS net_votes
    FROM posts_with_vote_totals JOIN question_tags ON question_id = parent_id
    WHERE post_type_id = 2 AND owner_user_id <> -1
    GROUP BY ALL
)
SELECT tag, row_number() OVER (PARTITION BY tag ORDER BY net_votes DESC, answers DESC, user_id)::INTEGER AS place,
       user_id, answers, net_votes
FROM earned
QUALIFY place <= 5
