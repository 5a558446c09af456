-- Each yearly vote file of the first load, cleaned on its own.
-- uses: typed_vote_files
SELECT * EXCLUDE (load_no) FROM typed_vote_files WHERE load_no = 0
