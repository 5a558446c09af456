-- The ten posts of each type with the most net votes in each month.
-- uses: gold_vote_stats_all_years
SELECT year, month, post_type,
       row_number() OVER (
           PARTITION BY year, month, post_type ORDER BY upvotes - downvotes DESC, total_votes DESC, post_id
       )::INTEGER AS place,
       post_id, upvotes - downvotes AS net_votes, total_votes, ViewCount
FROM gold_vote_stats_all_years
QUALIFY place <= 10
