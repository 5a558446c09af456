-- Bronze votes with 2023 replaced by its newest delivery, if there is one.
WITH newest AS (
    SELECT * EXCLUDE (load_no) FROM vote_reloads WHERE source_year = 2023 QUALIFY load_no = max(load_no) OVER ()
)
SELECT * FROM raw_votes WHERE source_year = 2022 OR (source_year = 2023 AND NOT EXISTS (FROM newest))
UNION ALL
SELECT * FROM newest
