-- Up votes and answers in the week before and the week after each bounty start.
-- uses: current_posts, current_votes
WITH events AS (
    SELECT post_id, creation_date AS time, true AS is_upvote FROM current_votes WHERE up = 1
    UNION ALL
    SELECT parent_id, creation_date, false FROM current_posts WHERE post_type_id = 2
)
SELECT id AS start_id, offer.post_id, creation_date AS started_at,
       count(*) FILTER (is_upvote AND time < creation_date) AS upvotes_before,
       count(*) FILTER (is_upvote AND time >= creation_date) AS upvotes_after,
       count(*) FILTER (NOT is_upvote AND time < creation_date) AS answers_before,
       count(*) FILTER (NOT is_upvote AND time >= creation_date) AS answers_after
FROM current_votes AS offer
LEFT JOIN events ON events.post_id = offer.post_id
    AND time >= creation_date - INTERVAL 168 HOUR AND time < creation_date + INTERVAL 168 HOUR
WHERE vote_type_id = 8 AND offer.post_id <> -1
GROUP BY ALL
