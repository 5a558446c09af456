-- Answers with a faulty parent and questions with a faulty accepted answer.
-- uses: current_posts
SELECT * FROM (
    SELECT post.id AS post_id,
           CASE WHEN post.parent_id IS NULL THEN 'parent_null'
                WHEN parent.id IS NULL THEN 'parent_missing'
                WHEN parent.post_type_id IS DISTINCT FROM 1 THEN 'parent_not_question'
                WHEN post.creation_date < parent.creation_date THEN 'before_parent' END AS problem,
           post.parent_id AS target_id
    FROM current_posts AS post LEFT JOIN current_posts AS parent ON parent.id = post.parent_id
    WHERE post.post_type_id = 2
    UNION ALL
    SELECT post.id,
           CASE WHEN answer.id IS NULL THEN 'accepted_missing'
                WHEN answer.post_type_id IS DISTINCT FROM 2 THEN 'accepted_not_answer'
                WHEN answer.parent_id IS DISTINCT FROM post.id THEN 'accepted_elsewhere' END,
           post.accepted_answer_id
    FROM current_posts AS post LEFT JOIN current_posts AS answer ON answer.id = post.accepted_answer_id
    WHERE post.post_type_id = 1 AND post.accepted_answer_id NOTNULL
)
WHERE problem NOTNULL
