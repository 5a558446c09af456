-- Silver's votes per known post and month.
-- uses: silver_votes
SELECT post_id_clean AS post_id, creation_year AS year, month(creation_ts)::INTEGER AS month,
       count(*) FILTER (vote_type_id_clean IN (2, 18, 20, 21, 32)) AS upvotes,
       count(*) FILTER (vote_type_id_clean IN (3, 33)) AS downvotes,
       count(*) AS total_votes
FROM silver_votes
WHERE -1 NOT IN (post_id_clean, vote_type_id_clean)
GROUP BY ALL
