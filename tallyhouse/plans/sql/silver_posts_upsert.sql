-- Silver posts after all loads: each id from the last load that brought it.
-- uses: cleaned_post_loads
SELECT * EXCLUDE (load_no) FROM cleaned_post_loads QUALIFY load_no = max(load_no) OVER (PARTITION BY Id)
