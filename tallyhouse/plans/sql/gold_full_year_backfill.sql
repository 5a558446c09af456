-- Gold for all months and every vote year.
-- uses: cleaned_vote_files, cleaned_post_files, post_type_names
WITH votes AS (
    SELECT DISTINCT ON (id) * FROM cleaned_vote_files ORDER BY creation_ts DESC, source_year DESC
), posts AS (
    SELECT DISTINCT ON (Id) * FROM cleaned_post_files WHERE CreationDate NOTNULL
    ORDER BY LastActivityDate DESC, source_year DESC
)
SELECT posts.Id AS post_id, ifnull(type_name, 'Other') AS post_type,
       creation_year AS year, month(creation_ts)::INTEGER AS month,
       ViewCount, AnswerCount, CommentCount, FavoriteCount,
       count(*) FILTER (vote_type_id_clean IN (2, 18, 20, 21, 32)) AS upvotes,
       count(*) FILTER (vote_type_id_clean IN (3, 33)) AS downvotes,
       count(*) AS total_votes,
       max(posts.Score) + upvotes - downvotes AS score,
       round(upvotes * 1000 / total_votes) / 1000 AS upvote_pct,
       round(downvotes * 1000 / total_votes) / 1000 AS downvote_pct
FROM posts
LEFT JOIN post_type_names USING (PostTypeId)
JOIN votes ON post_id_clean = posts.Id
WHERE -1 NOT IN (post_id_clean, vote_type_id_clean)
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8
