-- The newest version of each post in each yearly file of each load.
-- uses: typed_post_versions
SELECT * EXCLUDE (precedence) FROM typed_post_versions
WHERE source_year IN (2022, 2023)
QUALIFY precedence = min(precedence) OVER (PARTITION BY load_no, source_year, Id)
