-- Every state of each post's tracked columns, with the loads in which it held.
-- uses: cleaned_post_loads
WITH starts AS (
    SELECT * FROM (SELECT *, (Title, Tags, AcceptedAnswerId_clean, ClosedDate) AS state FROM cleaned_post_loads)
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY Id ORDER BY load_no)
)
SELECT Id AS post_id, (row_number() OVER by_load)::INTEGER AS version_no,
       Title, Tags, AcceptedAnswerId_clean, ClosedDate,
       load_no AS from_load, lead(load_no) OVER by_load AS to_load
FROM starts
WINDOW by_load AS (PARTITION BY Id ORDER BY load_no)
