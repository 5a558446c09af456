-- The newest version of each dated vote, with up and down as 0 or 1.
SELECT *, if(vote_type_id IN (2, 18, 20, 21, 32), 1, 0) AS up, if(vote_type_id IN (3, 33), 1, 0) AS down
FROM raw_votes
WHERE id NOTNULL AND creation_date NOTNULL
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY creation_date DESC, post_id DESC, vote_type_id DESC, user_id DESC, bounty_amount DESC
) = 1
