-- Raw vote rows by source year and by their fate in cleaning.
WITH in_file AS (
    SELECT *, CASE WHEN source_year NOT IN (2022, 2023) THEN 'other_year'
                   WHEN id IS NULL THEN 'null_id'
                   WHEN creation_date IS NULL THEN 'null_date'
                   WHEN row_number() OVER (PARTITION BY source_year, id ORDER BY creation_date DESC) > 1
                       THEN 'superseded_in_year'
                   WHEN month(creation_date) > 4 THEN 'outside_months' END AS reason
    FROM raw_votes
), fates AS (
    SELECT source_year, reason,
           row_number() OVER (PARTITION BY id, reason ORDER BY creation_date DESC, source_year DESC) = 1 AS wins
    FROM in_file
)
SELECT source_year, ifnull(reason, if(wins, 'kept', 'superseded_across_years')) AS fate, count(*) AS row_count
FROM fates
GROUP BY ALL
