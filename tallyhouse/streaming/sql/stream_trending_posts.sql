-- The five posts with the most up vote events in each seven-day window.
-- uses: vote_events
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, post_id)::INTEGER AS place,
       post_id, count(*) AS upvotes
FROM (SELECT *, (creation_date::DATE - unnest(range(7))::INTEGER)::TIMESTAMP AS window_start FROM vote_events)
WHERE vote_type_id IN (2, 18, 20, 21, 32) AND post_id <> -1
GROUP BY window_start, post_id
QUALIFY place <= 5
