-- Votes by post type and by the post's age.
-- uses: current_posts, current_votes
WITH by_age AS (
    SELECT post_type_id, greatest(vote.creation_date::DATE - post.creation_date::DATE, -1)::INTEGER AS age_days,
           sum(up)::BIGINT AS upvotes, sum(down)::BIGINT AS downvotes, count(*) AS total_votes
    FROM current_votes AS vote JOIN current_posts AS post ON post.id = vote.post_id
    WHERE post_type_id IN (1, 2) AND post.creation_date NOTNULL
    GROUP BY 1, 2
)
SELECT *, sum(total_votes) OVER (PARTITION BY post_type_id ORDER BY age_days)
          / sum(total_votes) OVER (PARTITION BY post_type_id) AS cumulative_share
FROM by_age
