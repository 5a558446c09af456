-- A stopped and resumed run ends with the same Gold table as an undisturbed one.
-- uses: gold_vote_stats_upsert
SELECT * FROM gold_vote_stats_upsert
