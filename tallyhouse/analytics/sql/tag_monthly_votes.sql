-- Votes per tag and month.
-- uses: question_tags, current_votes
SELECT tag, year(vote.creation_date)::INTEGER AS year, month(vote.creation_date)::INTEGER AS month,
       sum(up)::BIGINT AS upvotes, sum(down)::BIGINT AS downvotes, count(*) AS total_votes,
       count(DISTINCT question_id) AS threads
FROM current_votes AS vote
JOIN current_posts AS post ON post.id = vote.post_id
JOIN question_tags ON question_id = CASE post_type_id WHEN 1 THEN post.id WHEN 2 THEN parent_id END
GROUP BY ALL
