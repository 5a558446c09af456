-- Each Gold key that ever arose, from the last load after which it did.
-- uses: vote_stats_after_each_load
SELECT *, after_load < greatest(0, (SELECT max(load_no) FROM vote_reloads), (SELECT max(load_no) FROM post_reloads))
       AS is_stale
FROM vote_stats_after_each_load
WHERE year = 2023
QUALIFY after_load = max(after_load) OVER (PARTITION BY post_id, month)
