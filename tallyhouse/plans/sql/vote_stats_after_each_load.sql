-- The Gold rows, of every year, that Silver gives as it stands after each load.
-- uses: cleaned_vote_loads, cleaned_post_loads, post_type_names
WITH loads AS (
    SELECT 0 AS after_load UNION SELECT load_no FROM vote_reloads UNION SELECT load_no FROM post_reloads
), votes AS (
    SELECT * FROM loads JOIN cleaned_vote_loads ON load_no <= after_load
    QUALIFY load_no = max(load_no) OVER (PARTITION BY after_load, id)
), posts AS (
    SELECT * FROM loads JOIN cleaned_post_loads ON load_no <= after_load
    QUALIFY load_no = max(load_no) OVER (PARTITION BY after_load, Id)
)
SELECT posts.after_load, posts.Id AS post_id, ifnull(type_name, 'Other') AS post_type,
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
JOIN votes ON votes.after_load = posts.after_load AND post_id_clean = posts.Id
WHERE -1 NOT IN (post_id_clean, vote_type_id_clean)
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9
