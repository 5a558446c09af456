-- Each post's running vote balance by month.
-- uses: gold_vote_stats_all_years
SELECT post_id, year, month, upvotes - downvotes AS net_votes,
       (sum(net_votes) OVER by_month)::BIGINT AS running_net,
       net_votes - lag(net_votes) OVER by_month AS net_change,
       total_votes / sum(total_votes) OVER (PARTITION BY post_id) AS vote_share
FROM gold_vote_stats_all_years
WINDOW by_month AS (PARTITION BY post_id ORDER BY year, month)
