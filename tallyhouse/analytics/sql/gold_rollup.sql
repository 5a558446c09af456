-- Gold's totals with all subtotals.
-- uses: gold_vote_stats_all_years
SELECT ifnull(gold.post_type, 'All') AS post_type, ifnull(gold.year, 0) AS year, ifnull(gold.month, 0) AS month,
       count(DISTINCT post_id) AS posts, sum(upvotes)::BIGINT AS upvotes, sum(downvotes)::BIGINT AS downvotes,
       sum(total_votes)::BIGINT AS total_votes, sum(upvotes) / sum(total_votes) AS upvote_share
FROM gold_vote_stats_all_years AS gold
GROUP BY ROLLUP (gold.post_type), ROLLUP (gold.year, gold.month)
HAVING count(*) > 0
