-- Nulls, distinct values and longest binary value of every raw column, per yearly file.
WITH cells AS (
    SELECT 'posts' AS dataset, *
    FROM (SELECT source_year, COLUMNS(* EXCLUDE (source_year))::VARCHAR FROM raw_posts)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (source_year))))
    UNION ALL
    SELECT 'votes', *
    FROM (SELECT source_year, COLUMNS(* EXCLUDE (source_year))::VARCHAR FROM raw_votes)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (source_year))))
)
SELECT dataset, source_year, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count,
       max(octet_length(value::BLOB)) FILTER (
           column_name IN ('owner_display_name', 'last_editor_display_name', 'body', 'title', 'tags', 'content_license')
       ) AS max_bytes
FROM cells
GROUP BY ALL
