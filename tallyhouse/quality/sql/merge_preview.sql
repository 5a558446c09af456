-- How many rows each load delivers, and how many Silver rows it inserts and replaces. The first load is 0.
-- uses: cleaned_post_loads, cleaned_vote_loads
WITH delivered AS (
    SELECT 'posts' AS dataset, 0 AS load_no FROM raw_posts
    UNION ALL SELECT 'posts', load_no FROM post_reloads
    UNION ALL SELECT 'votes', 0 FROM raw_votes
    UNION ALL SELECT 'votes', load_no FROM vote_reloads
), merged AS (
    SELECT dataset, load_no, load_no = min(load_no) OVER (PARTITION BY dataset, id) AS is_new
    FROM (
        SELECT 'posts' AS dataset, load_no, Id AS id FROM cleaned_post_loads
        UNION ALL SELECT 'votes', load_no, id FROM cleaned_vote_loads
    )
)
SELECT dataset, load_no, delivered_rows,
       count(*) FILTER (is_new) AS inserted_rows, count(*) FILTER (NOT is_new) AS replaced_rows
FROM (SELECT *, count(*) AS delivered_rows FROM delivered GROUP BY ALL) LEFT JOIN merged USING (dataset, load_no)
GROUP BY ALL
