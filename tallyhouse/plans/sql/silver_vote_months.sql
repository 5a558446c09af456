-- What each month of Silver votes holds after all loads, in however many files.
-- uses: silver_votes_upsert
SELECT creation_year AS year, month(creation_ts)::INTEGER AS month, count(*) AS row_count,
       count(DISTINCT post_id_clean) AS post_count, min(id) AS min_id, max(id) AS max_id
FROM silver_votes_upsert
GROUP BY ALL
