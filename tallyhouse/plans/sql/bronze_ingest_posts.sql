-- Bronze posts: the delivered rows of both source years.
SELECT * FROM raw_posts WHERE source_year IN (2022, 2023)
