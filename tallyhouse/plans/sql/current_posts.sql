-- The newest version of each real post of the first load.
-- uses: ranked_post_versions
SELECT * FROM ranked_post_versions WHERE load_no = 0 QUALIFY precedence = min(precedence) OVER (PARTITION BY id)
