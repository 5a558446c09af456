-- Runs of five or more votes on one post with gaps of at most 30 minutes.
-- uses: current_votes
WITH marked AS (
    SELECT *, if(
        creation_date <= lag(creation_date) OVER (PARTITION BY post_id ORDER BY creation_date) + INTERVAL 30 MINUTE, 0, 1
    ) AS starts_run
    FROM current_votes
    WHERE post_id <> -1
)
SELECT post_id, min(creation_date) AS started_at, max(creation_date) AS ended_at,
       sum(up)::BIGINT AS upvotes, sum(down)::BIGINT AS downvotes, count(*) AS total_votes
FROM (SELECT *, sum(starts_run) OVER (PARTITION BY post_id ORDER BY creation_date) AS run FROM marked)
GROUP BY post_id, run
HAVING total_votes >= 5
