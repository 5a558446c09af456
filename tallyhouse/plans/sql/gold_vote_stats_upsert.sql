-- Gold after all loads when rows are merged and never deleted.
-- uses: merged_vote_stats
SELECT * EXCLUDE (after_load, is_stale) FROM merged_vote_stats
