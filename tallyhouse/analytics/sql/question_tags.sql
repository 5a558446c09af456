-- One row per question and tag.
-- uses: current_posts
WITH pieces AS (
    SELECT id AS question_id, lower(trim(unnest(parts), ' ')) AS tag, generate_subscripts(parts, 1) AS position
    FROM (SELECT id, string_split_regex(decode(tags), '[<>|]') AS parts FROM current_posts WHERE post_type_id = 1)
)
SELECT question_id, tag, row_number() OVER (PARTITION BY question_id ORDER BY min(position))::INTEGER AS tag_position
FROM pieces
WHERE tag <> ''
GROUP BY question_id, tag
