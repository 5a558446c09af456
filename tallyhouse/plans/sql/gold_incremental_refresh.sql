-- Gold as the final Silver tables give it.
-- uses: merged_vote_stats
SELECT * EXCLUDE (after_load, is_stale) FROM merged_vote_stats WHERE NOT is_stale
