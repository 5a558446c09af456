-- Whether, and if not why not, the Silver votes of each month reach Gold.
-- uses: silver_votes, silver_posts
WITH outcomes AS (
    SELECT *, CASE WHEN post_id_clean = -1 THEN 'unknown_post'
                   WHEN vote_type_id_clean = -1 THEN 'unknown_type'
                   WHEN post_id_clean NOT IN (SELECT id FROM raw_posts WHERE id NOTNULL) THEN 'post_never_delivered'
                   WHEN post_id_clean NOT IN (SELECT Id FROM silver_posts) THEN 'post_not_in_silver'
                   WHEN creation_year <> 2023 THEN 'other_year'
                   ELSE 'counted' END AS outcome
    FROM silver_votes
)
SELECT creation_year AS year, month(creation_ts)::INTEGER AS month, outcome,
       count(*) AS vote_count, count(DISTINCT post_id_clean) AS post_count
FROM outcomes
GROUP BY ALL
