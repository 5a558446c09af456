-- Silver votes without filled bounties: the amount is the one that the winning row was delivered with.
-- uses: cleaned_vote_files
SELECT DISTINCT ON (vote.id) vote.* EXCLUDE (bounty_amount_clean, source_year),
       if(vote_type_id IN (8, 9), bounty_amount, NULL)::DOUBLE AS bounty_amount_clean
FROM cleaned_vote_files AS vote
JOIN raw_votes AS raw ON raw.id = vote.id AND raw.source_year = vote.source_year AND creation_date = creation_ts
WHERE month(creation_ts) <= 4
ORDER BY creation_ts DESC, vote.source_year DESC, post_id DESC, vote_type_id DESC, user_id DESC, bounty_amount DESC
