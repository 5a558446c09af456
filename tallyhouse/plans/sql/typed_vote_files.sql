-- The newest version of each vote in each yearly file of each load, with Silver's columns. The first load is 0.
WITH delivered AS (
    SELECT *,
           quantile_disc(bounty_amount, 0.5) FILTER (vote_type_id IN (8, 9))
               OVER (PARTITION BY load_no, source_year) AS median
    FROM (SELECT *, 0 AS load_no FROM raw_votes UNION ALL FROM vote_reloads)
    WHERE source_year IN (2022, 2023)
)
SELECT id,
       ifnull(post_id, -1) AS post_id_clean,
       ifnull(vote_type_id, -1) AS vote_type_id_clean,
       creation_date AS creation_ts,
       strftime(creation_date, '%Y-%m-%d') AS creation_date_str,
       year(creation_date)::INTEGER AS creation_year,
       ifnull(if(vote_type_id IN (5, 8), user_id, NULL), -1) AS user_id_clean,
       if(vote_type_id IN (8, 9), coalesce(bounty_amount, median, 0), NULL)::DOUBLE AS bounty_amount_clean,
       source_year,
       load_no
FROM delivered
WHERE id NOTNULL AND creation_date NOTNULL
QUALIFY row_number() OVER (
    PARTITION BY load_no, source_year, id
    ORDER BY creation_date DESC, post_id DESC, vote_type_id DESC, user_id DESC, bounty_amount DESC
) = 1
