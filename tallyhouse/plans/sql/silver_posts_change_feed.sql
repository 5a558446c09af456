-- What each later load inserts into or changes in Silver posts.
-- uses: cleaned_post_loads
WITH pairs AS (
    SELECT load_no, Id AS post_id, post AS new, lag(post) OVER (PARTITION BY Id ORDER BY load_no) AS old
    FROM cleaned_post_loads AS post
), compared AS (
    SELECT *, json_keys(to_json(new)).filter(
        lambda name: name <> 'load_no' AND (to_json(new) ->> name) IS DISTINCT FROM (to_json(old) ->> name)
    ) AS differing
    FROM pairs
)
SELECT load_no, post_id, if(old IS NULL, 'insert', 'update') AS change_type,
       if(old IS NULL, NULL, array_to_string(differing, ',')) AS changed_columns,
       old.Score AS old_score, new.Score AS new_score,
       (new.LastActivityDate < old.LastActivityDate) IS TRUE AS went_back
FROM compared
WHERE load_no > 0 AND len(differing) > 0
