-- The Gold rows of every year, and one row of zeros for each Silver post that has none.
-- uses: gold_vote_stats_all_years, silver_posts, post_type_names
SELECT post_id, post_type, year, month, upvotes, downvotes, total_votes, score FROM gold_vote_stats_all_years
UNION ALL
SELECT Id, ifnull(type_name, 'Other'), NULL, NULL, 0, 0, 0, Score
FROM silver_posts LEFT JOIN post_type_names USING (PostTypeId)
WHERE Id NOT IN (SELECT post_id FROM gold_vote_stats_all_years)
