-- The distinct vote events.
SELECT DISTINCT id, post_id, vote_type_id, creation_date FROM raw_votes WHERE id NOTNULL AND creation_date NOTNULL
