-- Votes per day on a gapless calendar.
-- uses: current_votes
WITH calendar AS (
    SELECT unnest(generate_series(min(creation_date::DATE), max(creation_date::DATE), INTERVAL 1 DAY))::DATE AS vote_day
    FROM current_votes
), daily AS (
    SELECT vote_day, count(*) FILTER (up = 1) AS upvotes, count(*) FILTER (down = 1) AS downvotes,
           count(id) AS total_votes
    FROM calendar LEFT JOIN current_votes ON creation_date::DATE = vote_day
    GROUP BY vote_day
)
SELECT *, avg(total_votes) OVER (ORDER BY vote_day ROWS 6 PRECEDING) AS avg_7_days,
       total_votes - lag(total_votes, 7) OVER (ORDER BY vote_day) AS week_change
FROM daily
