-- Votes per month and type in 2022 and 2023.
-- uses: silver_votes
SELECT month(creation_ts)::INTEGER AS month, vote_type_id_clean AS vote_type_id,
       count(*) FILTER (creation_year = 2022) AS votes_2022,
       count(*) FILTER (creation_year = 2023) AS votes_2023,
       (votes_2023 - votes_2022) / nullif(votes_2022, 0) AS growth
FROM silver_votes
WHERE creation_year IN (2022, 2023)
GROUP BY 1, 2
