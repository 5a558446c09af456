-- How many authors of each starting month post in each later month.
-- uses: current_posts
WITH activity AS (
    SELECT owner_user_id AS author, date_trunc('month', creation_date)::DATE AS month,
           min(month) OVER (PARTITION BY owner_user_id) AS cohort_month
    FROM current_posts
    WHERE owner_user_id <> -1 AND creation_date NOTNULL
)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_since,
       count(DISTINCT author) AS active_authors, cohort_size, active_authors / cohort_size AS retention
FROM activity
JOIN (SELECT cohort_month, count(DISTINCT author) AS cohort_size FROM activity GROUP BY 1) USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
