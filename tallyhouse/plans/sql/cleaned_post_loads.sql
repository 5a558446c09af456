-- The rows that each load brings to Silver posts.
-- uses: typed_post_files
SELECT * EXCLUDE (source_year) FROM typed_post_files
WHERE month(CreationDate) <= 4
QUALIFY row_number() OVER (PARTITION BY load_no, Id ORDER BY LastActivityDate DESC, source_year DESC) = 1
