-- Vote statistics per post and month after the first load, for every year.
-- uses: vote_stats_after_each_load
SELECT * EXCLUDE (after_load) FROM vote_stats_after_each_load WHERE after_load = 0
