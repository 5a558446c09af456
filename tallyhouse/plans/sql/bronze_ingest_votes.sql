-- Bronze votes: the delivered rows of both source years.
SELECT * FROM raw_votes WHERE source_year IN (2022, 2023)
