-- Voted posts ranked by the Wilson lower bound of their share of up votes.
-- uses: posts_with_vote_totals
SELECT id AS post_id, u AS upvotes, d AS downvotes,
       if(u = 0, 0, (u + z * z / 2 - z * sqrt(u * d / (u + d) + z * z / 4)) / (u + d + z * z)) AS approval,
       rank() OVER (ORDER BY approval DESC) AS place
FROM (SELECT id, upvotes AS u, downvotes AS d, 1.96::DOUBLE AS z FROM posts_with_vote_totals)
WHERE u + d > 0
