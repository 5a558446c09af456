-- The exact median bounty per source year. The job's estimate may differ once there are many distinct amounts.
SELECT source_year, count(bounty_amount) AS amounts,
       coalesce(quantile_disc(bounty_amount, 0.5), 0)::DOUBLE AS median_bounty
FROM (VALUES (2022), (2023)) AS years(source_year)
LEFT JOIN (FROM raw_votes WHERE vote_type_id IN (8, 9)) USING (source_year)
GROUP BY source_year
