-- What each author wrote and received.
-- uses: posts_with_vote_totals
SELECT post.owner_user_id AS user_id,
       count(*) FILTER (post.post_type_id = 1) AS questions,
       count(*) FILTER (post.post_type_id = 2) AS answers,
       count(*) FILTER (post.post_type_id = 2 AND parent.post_type_id = 1 AND parent.accepted_answer_id = post.id)
           AS accepted_answers,
       sum(upvotes)::BIGINT AS upvotes, sum(downvotes)::BIGINT AS downvotes,
       min(post.creation_date) AS first_post_at, max(post.creation_date) AS last_post_at
FROM posts_with_vote_totals AS post LEFT JOIN current_posts AS parent ON parent.id = post.parent_id
WHERE post.owner_user_id <> -1
GROUP BY 1
