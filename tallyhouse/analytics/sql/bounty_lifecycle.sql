-- Each bounty start with the close that directly follows it.
-- uses: current_votes
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY creation_date, id) AS position
    FROM current_votes
    WHERE vote_type_id IN (8, 9) AND post_id <> -1
)
SELECT offer.id AS start_id, offer.post_id, offer.user_id AS sponsor_id, offer.creation_date AS started_at,
       offer.bounty_amount AS offered, award.id AS close_id, award.creation_date AS closed_at,
       award.bounty_amount AS awarded, (epoch_us(closed_at) - epoch_us(started_at)) // 1000000 AS open_seconds
FROM numbered AS offer
LEFT JOIN numbered AS award
    ON award.post_id = offer.post_id AND award.position = offer.position + 1 AND award.vote_type_id = 9
WHERE offer.vote_type_id = 8
