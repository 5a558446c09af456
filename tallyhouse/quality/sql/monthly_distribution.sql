-- Cleaned rows per yearly file and creation month.
-- uses: cleaned_post_files, cleaned_vote_files
SELECT dataset, source_year, month(created)::INTEGER AS month, count(*) AS row_count
FROM (
    SELECT 'posts' AS dataset, source_year, CreationDate AS created FROM cleaned_post_files
    UNION ALL
    SELECT 'votes', source_year, creation_ts FROM cleaned_vote_files
)
WHERE month <= 4
GROUP BY ALL
ORDER BY ALL
