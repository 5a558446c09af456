-- Each post's newest version over all loads, files and months.
-- uses: typed_post_versions
SELECT * EXCLUDE (source_year, load_no, precedence) FROM typed_post_versions WHERE precedence = 1
