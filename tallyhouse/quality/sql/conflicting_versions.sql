-- The ids delivered with differing contents.
WITH versions AS (
    SELECT 'posts' AS dataset, id, ifnull(last_activity_date, creation_date) AS time, files
    FROM (SELECT * EXCLUDE (source_year), list(source_year) AS files FROM raw_posts GROUP BY ALL)
    UNION ALL
    SELECT 'votes', id, creation_date, files
    FROM (SELECT * EXCLUDE (source_year), list(source_year) AS files FROM raw_votes GROUP BY ALL)
)
SELECT dataset, id, sum(len(files))::BIGINT AS row_count, count(*) AS version_count,
       list_unique(flatten(list(files)))::BIGINT AS file_count, count(*) FILTER (age = 1) > 1 AS tied
FROM (SELECT *, rank() OVER (PARTITION BY dataset, id ORDER BY time DESC) AS age FROM versions WHERE id NOTNULL)
GROUP BY dataset, id
HAVING version_count > 1
