-- Silver posts after the first load.
-- uses: cleaned_post_loads
SELECT * EXCLUDE (load_no) FROM cleaned_post_loads WHERE load_no = 0
