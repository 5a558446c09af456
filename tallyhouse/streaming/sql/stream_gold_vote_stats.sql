-- The stream ends with the same Gold table as the batch job.
-- uses: gold_vote_stats
SELECT * FROM gold_vote_stats
