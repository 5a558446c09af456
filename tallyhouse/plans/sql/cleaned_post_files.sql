-- Each yearly post file of the first load, cleaned on its own.
-- uses: typed_post_files
SELECT * EXCLUDE (load_no) FROM typed_post_files WHERE load_no = 0
