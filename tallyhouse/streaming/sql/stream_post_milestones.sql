-- The time of each post's 10th, 25th and 100th up vote.
-- uses: vote_events
SELECT post_id, row_number() OVER (PARTITION BY post_id ORDER BY min(creation_date))::INTEGER AS milestone,
       min(creation_date) AS reached_at
FROM vote_events
WHERE vote_type_id IN (2, 18, 20, 21, 32) AND post_id <> -1
GROUP BY post_id, id
QUALIFY milestone IN (10, 25, 100)
