-- For each day on which it changes, how many questions still wait for a first answer at its end.
-- uses: current_posts
WITH questions AS (
    SELECT creation_date::DATE AS asked_on, closed_date,
           (SELECT min(creation_date) FROM current_posts WHERE post_type_id = 2 AND parent_id = question.id)
               AS answered_at
    FROM current_posts AS question
    WHERE post_type_id = 1 AND creation_date NOTNULL
), moves AS (
    SELECT asked_on AS day, 'asked' AS move FROM questions
    UNION ALL
    SELECT greatest(asked_on, answered_at::DATE), 'answered'
    FROM questions WHERE answered_at <= ifnull(closed_date, answered_at)
    UNION ALL
    SELECT greatest(asked_on, closed_date::DATE), 'closed'
    FROM questions WHERE closed_date < answered_at OR (closed_date NOTNULL AND answered_at ISNULL)
)
SELECT *, (sum(asked - answered - closed) OVER (ORDER BY day))::BIGINT AS waiting
FROM (
    SELECT day, count(*) FILTER (move = 'asked') AS asked, count(*) FILTER (move = 'answered') AS answered,
           count(*) FILTER (move = 'closed') AS closed
    FROM moves
    GROUP BY day
)
