-- The merged Gold rows that the final Silver tables no longer give.
-- uses: merged_vote_stats
SELECT post_id, year, month, upvotes, downvotes, total_votes, after_load AS last_load
FROM merged_vote_stats
WHERE is_stale
