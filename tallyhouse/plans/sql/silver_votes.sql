-- Silver votes after the first load.
-- uses: cleaned_vote_loads
SELECT * EXCLUDE (load_no) FROM cleaned_vote_loads WHERE load_no = 0
