-- The rows that each load brings to Silver votes.
-- uses: typed_vote_files
SELECT * EXCLUDE (source_year) FROM typed_vote_files
WHERE month(creation_ts) <= 4
QUALIFY row_number() OVER (PARTITION BY load_no, id ORDER BY creation_ts DESC, source_year DESC) = 1
