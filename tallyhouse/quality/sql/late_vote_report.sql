-- How the vote ids of each month first arrived.
WITH arrivals AS (
    SELECT DISTINCT ON (id) *
    FROM (SELECT *, 0 AS load_no FROM raw_votes UNION ALL FROM vote_reloads)
    WHERE id NOTNULL AND creation_date NOTNULL
    ORDER BY load_no, source_year, creation_date
)
SELECT year(creation_date)::INTEGER AS year, month(creation_date)::INTEGER AS month,
       count(*) FILTER (load_no = 0 AND source_year <= year(creation_date)) AS on_time,
       count(*) FILTER (load_no = 0 AND source_year > year(creation_date)) AS late_file,
       count(*) FILTER (load_no > 0) AS late_load,
       (late_file + late_load) / count(*) AS late_share
FROM arrivals
GROUP BY 1, 2
