-- The wait for a first answer, per tag.
-- uses: question_tags
WITH waits AS (
    SELECT question.id AS question_id,
           min(epoch_us(answer.creation_date) - epoch_us(question.creation_date)) // 1000000 AS wait
    FROM current_posts AS question
    LEFT JOIN current_posts AS answer
        ON answer.parent_id = question.id AND answer.post_type_id = 2 AND answer.creation_date >= question.creation_date
    WHERE question.creation_date NOTNULL
    GROUP BY 1
)
SELECT tag, count(*) AS questions, count(wait) AS answered,
       list(wait ORDER BY wait)[(answered + 1) // 2] AS median_seconds,
       list(wait ORDER BY wait)[(9 * answered + 9) // 10] AS p90_seconds
FROM question_tags JOIN waits USING (question_id)
GROUP BY tag
