-- What the three catalog tables hold after each load. The first load is 0.
-- uses: cleaned_post_loads, cleaned_vote_loads, vote_stats_after_each_load
WITH runs AS (
    SELECT 0 AS run UNION SELECT load_no FROM vote_reloads UNION SELECT load_no FROM post_reloads
), merged AS (
    SELECT 'posts' AS table_name, load_no, [Id] AS row_key, Id AS post_id, NULL AS up, NULL AS down
    FROM cleaned_post_loads
    UNION ALL
    SELECT 'votes', load_no, [id], post_id_clean, (vote_type_id_clean IN (2, 18, 20, 21, 32))::BIGINT,
           (vote_type_id_clean IN (3, 33))::BIGINT
    FROM cleaned_vote_loads
    UNION ALL
    SELECT 'vote_stats_per_post', after_load, [post_id, month], post_id, upvotes, downvotes
    FROM vote_stats_after_each_load WHERE year = 2023
), held AS (
    SELECT * FROM runs JOIN merged ON load_no <= run
    QUALIFY load_no = max(load_no) OVER (PARTITION BY run, table_name, row_key)
)
SELECT run AS load_no, table_name, count(row_key) AS row_count, count(*) FILTER (held.load_no = run) AS merged_rows,
       count(DISTINCT post_id) AS post_count,
       if(table_name = 'posts', NULL, coalesce(sum(up), 0))::BIGINT AS upvotes,
       if(table_name = 'posts', NULL, coalesce(sum(down), 0))::BIGINT AS downvotes
FROM (SELECT run, unnest(['posts', 'votes', 'vote_stats_per_post']) AS table_name FROM runs)
LEFT JOIN held USING (run, table_name)
GROUP BY run, table_name
