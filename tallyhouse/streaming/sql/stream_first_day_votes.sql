-- The votes cast within 24 hours of a creation date delivered for their post.
-- uses: vote_events
SELECT DISTINCT post.id AS post_id, post.creation_date AS posted_at, vote.id AS vote_id,
       ifnull(vote_type_id, -1) AS vote_type_id, vote.creation_date AS voted_at,
       (epoch_us(voted_at) - epoch_us(posted_at)) // 1000000 AS delay_seconds
FROM raw_posts AS post JOIN vote_events AS vote ON vote.post_id = post.id
WHERE post.id NOT IN (1000000001, 1000000010) AND voted_at >= posted_at AND voted_at < posted_at + INTERVAL 24 HOUR
