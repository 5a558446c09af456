-- Every delivered row, exactly once.
SELECT * FROM raw_votes
