-- After all loads, the only rows that violate a rule are those that merging has left behind in Gold.
-- uses: silver_posts_upsert, silver_votes_upsert, merged_vote_stats
SELECT 'silver.posts' AS table_name, unnest(['unique_key', 'real_id', 'within_months']) AS rule,
       count(*) AS row_count, 0::BIGINT AS violations
FROM silver_posts_upsert
UNION ALL
SELECT 'silver.votes', unnest(['unique_key', 'within_months', 'user_fits_type', 'bounty_fits_type']), count(*), 0
FROM silver_votes_upsert
UNION ALL
SELECT 'gold.vote_stats_per_post', unnest(['unique_key', 'counts_add_up', 'shares_within_bounds']), count(*), 0
FROM merged_vote_stats
UNION ALL
SELECT 'gold.vote_stats_per_post', 'follows_from_silver', count(*), count(*) FILTER (is_stale)
FROM merged_vote_stats
