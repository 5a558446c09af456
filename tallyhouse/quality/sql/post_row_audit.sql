-- Raw post rows by source year and by their fate in cleaning.
-- uses: ranked_post_versions
WITH in_file AS (
    SELECT *, CASE WHEN source_year NOT IN (2022, 2023) THEN 'other_year'
                   WHEN id IS NULL THEN 'null_id'
                   WHEN precedence IS NULL THEN 'artificial'
                   WHEN precedence > min(precedence) OVER (PARTITION BY source_year, id) THEN 'superseded_in_year'
                   WHEN creation_date IS NULL THEN 'null_date'
                   WHEN month(creation_date) > 4 THEN 'outside_months' END AS reason
    FROM (
        FROM ranked_post_versions WHERE load_no = 0
        UNION ALL BY NAME
        FROM raw_posts WHERE id IS NULL OR id IN (1000000001, 1000000010)
    )
), fates AS (
    SELECT source_year, reason,
           row_number() OVER (PARTITION BY id, reason ORDER BY last_activity_date DESC, source_year DESC) = 1 AS wins
    FROM in_file
)
SELECT source_year, ifnull(reason, if(wins, 'kept', 'superseded_across_years')) AS fate, count(*) AS row_count
FROM fates
GROUP BY ALL
