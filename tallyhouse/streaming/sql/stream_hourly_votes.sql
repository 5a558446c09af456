-- Vote events per clock hour.
-- uses: vote_events
SELECT date_trunc('hour', creation_date) AS hour_start,
       count(*) FILTER (vote_type_id IN (2, 18, 20, 21, 32)) AS upvotes,
       count(*) FILTER (vote_type_id IN (3, 33)) AS downvotes,
       count(*) AS total_votes
FROM vote_events
GROUP BY ALL
