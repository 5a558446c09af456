-- Silver votes of the first load after the text delivery was typed, cleaned on its own and merged in.
-- uses: silver_votes, conform_text_votes
WITH newest_in_file AS (
    SELECT *,
           (SELECT quantile_disc(bounty_amount, 0.5) FROM conform_text_votes
            WHERE source_year = vote.source_year AND vote_type_id IN (8, 9)) AS median
    FROM conform_text_votes AS vote
    WHERE source_year IN (2022, 2023) AND id NOTNULL AND creation_date NOTNULL
    QUALIFY row_number() OVER (
        PARTITION BY source_year, id
        ORDER BY creation_date DESC, post_id DESC, vote_type_id DESC, user_id DESC, bounty_amount DESC
    ) = 1
), survivors AS (
    SELECT * FROM newest_in_file
    WHERE month(creation_date) <= 4
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY creation_date DESC, source_year DESC) = 1
)
SELECT * FROM silver_votes ANTI JOIN survivors USING (id)
UNION ALL
SELECT id, ifnull(post_id, -1), ifnull(vote_type_id, -1),
       creation_date, strftime(creation_date, '%Y-%m-%d'), year(creation_date)::INTEGER,
       ifnull(if(vote_type_id IN (5, 8), user_id, NULL), -1),
       if(vote_type_id IN (8, 9), coalesce(bounty_amount, median, 0), NULL)::DOUBLE
FROM survivors
