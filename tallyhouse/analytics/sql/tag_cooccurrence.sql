-- Pairs of tags that share a question.
-- uses: question_tags
WITH uses AS (SELECT *, count(*) OVER (PARTITION BY tag) AS questions FROM question_tags)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS together,
       together / (a.questions + b.questions - together) AS jaccard,
       together * (SELECT count(DISTINCT question_id) FROM question_tags) / (a.questions * b.questions) AS lift
FROM uses AS a JOIN uses AS b ON a.question_id = b.question_id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.questions, b.questions
