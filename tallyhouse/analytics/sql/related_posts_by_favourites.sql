-- For each post the five that share the most fans with it.
-- uses: current_votes
WITH fans AS (
    SELECT post_id, user_id, count(*) OVER (PARTITION BY post_id) AS fan_count
    FROM current_votes
    WHERE vote_type_id = 5 AND post_id <> -1 AND user_id <> -1
    GROUP BY post_id, user_id
)
SELECT a.post_id, row_number() OVER (PARTITION BY a.post_id ORDER BY count(*) DESC, b.post_id)::INTEGER AS place,
       b.post_id AS related_id, count(*) AS shared_fans, count(*) / sqrt(a.fan_count * b.fan_count) AS cosine
FROM fans AS a JOIN fans AS b ON a.user_id = b.user_id AND a.post_id <> b.post_id
GROUP BY a.post_id, b.post_id, a.fan_count, b.fan_count
QUALIFY place <= 5
