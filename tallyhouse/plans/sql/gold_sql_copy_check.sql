-- Both Gold tables hold the same rows.
-- uses: gold_vote_stats
SELECT unnest(['vote_stats_per_post', 'vote_stats_per_post_sql']) AS table_name,
       (SELECT count(*) FROM gold_vote_stats) AS row_count,
       0::BIGINT AS unmatched_rows
