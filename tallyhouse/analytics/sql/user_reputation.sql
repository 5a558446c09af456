-- The points of each known author or bounty sponsor.
-- uses: current_posts, current_votes
WITH days AS (
    SELECT owner_user_id AS user_id, 10 * sum(up) AS earned, 2 * sum(down) AS forfeited,
           sum(bounty_amount) FILTER (vote_type_id = 9) AS awarded
    FROM current_posts AS post JOIN current_votes AS vote ON vote.post_id = post.id
    GROUP BY owner_user_id, vote.creation_date::DATE
), entries AS (
    SELECT user_id, least(earned, 200) - forfeited AS voted, greatest(earned - 200, 0) AS lost, awarded AS bounty
    FROM days
    UNION ALL BY NAME SELECT owner_user_id AS user_id FROM current_posts
    UNION ALL BY NAME SELECT user_id, -bounty_amount::BIGINT AS bounty FROM current_votes WHERE vote_type_id = 8
    UNION ALL BY NAME
    SELECT answer.owner_user_id AS user_id, 15 AS accepted
    FROM current_posts AS answer JOIN current_posts AS question ON question.id = answer.parent_id
    WHERE answer.post_type_id = 2 AND question.post_type_id = 1 AND question.accepted_answer_id = answer.id
      AND answer.owner_user_id IS DISTINCT FROM question.owner_user_id
)
SELECT user_id, ifnull(sum(voted), 0)::BIGINT AS vote_points, ifnull(sum(lost), 0)::BIGINT AS lost_to_cap,
       ifnull(sum(accepted), 0)::BIGINT AS acceptance_points, ifnull(sum(bounty), 0)::BIGINT AS bounty_points,
       vote_points + acceptance_points + bounty_points AS reputation
FROM entries
WHERE user_id <> -1
GROUP BY user_id
