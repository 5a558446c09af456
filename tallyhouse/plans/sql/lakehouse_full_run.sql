-- Rows and distinct ids of the five stored tables.
-- uses: bronze_ingest_posts, bronze_ingest_votes, silver_posts, silver_votes, gold_vote_stats
SELECT 'bronze.posts' AS table_name, count(*) AS row_count, count(DISTINCT id) AS id_count FROM bronze_ingest_posts
UNION ALL SELECT 'bronze.votes', count(*), count(DISTINCT id) FROM bronze_ingest_votes
UNION ALL SELECT 'silver.posts', count(*), count(DISTINCT Id) FROM silver_posts
UNION ALL SELECT 'silver.votes', count(*), count(DISTINCT id) FROM silver_votes
UNION ALL SELECT 'gold.vote_stats_per_post', count(*), count(DISTINCT post_id) FROM gold_vote_stats
