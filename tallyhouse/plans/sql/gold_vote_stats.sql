-- Gold after the first load.
-- uses: gold_vote_stats_all_years
SELECT * FROM gold_vote_stats_all_years WHERE year = 2023
