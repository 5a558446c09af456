-- The current posts with the votes that each has received.
-- uses: current_posts, current_votes
SELECT post.*,
       (SELECT count(*) FROM current_votes WHERE post_id = post.id AND up = 1) AS upvotes,
       (SELECT count(*) FROM current_votes WHERE post_id = post.id AND down = 1) AS downvotes
FROM current_posts AS post
