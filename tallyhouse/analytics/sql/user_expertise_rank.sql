-- Weighted PageRank after 20 iterations.
-- uses: help_links
WITH RECURSIVE users AS (
    SELECT asker AS user_id FROM help_links UNION SELECT answerer FROM help_links
), shares AS (
    SELECT asker, answerer, weight / sum(weight) OVER (PARTITION BY asker) AS share FROM help_links
), ranks(step, user_id, expertise) AS (
    SELECT 0, user_id, 1 / count(*) OVER () FROM users
    UNION ALL
    SELECT step + 1, user_id,
           0.85 * ifnull(inflow, 0)
           + (0.15 + 0.85 * sum(if(user_id IN (SELECT asker FROM shares), 0, expertise)) OVER ()) / count(*) OVER ()
    FROM ranks
    LEFT JOIN (
        SELECT answerer, sum(expertise * share) AS inflow FROM ranks JOIN shares ON asker = user_id GROUP BY answerer
    ) ON answerer = user_id
    WHERE step < 20
)
SELECT user_id, expertise FROM ranks WHERE step = 20
