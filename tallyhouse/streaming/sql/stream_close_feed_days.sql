-- The day ledger of the live feed, with an allowance of seven days.
WITH events AS (
    SELECT vote_type_id, creation_date::DATE AS vote_day, max(arrived_at::DATE) AS last_delivery,
           creation_date::DATE < min(arrived_at::DATE) - 7 AS is_late
    FROM vote_feed
    WHERE id NOTNULL AND creation_date NOTNULL
    GROUP BY id, post_id, vote_type_id, creation_date
)
SELECT vote_day, if(vote_day < (SELECT max(last_delivery) - 7 FROM events), 'final', 'open') AS status,
       count(*) FILTER (NOT is_late AND vote_type_id IN (2, 18, 20, 21, 32)) AS upvotes,
       count(*) FILTER (NOT is_late AND vote_type_id IN (3, 33)) AS downvotes,
       count(*) FILTER (NOT is_late) AS total_votes,
       count(*) FILTER (is_late) AS late_votes
FROM events
GROUP BY vote_day
