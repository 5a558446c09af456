-- Each post's most recently active version over all loads.
-- uses: cleaned_post_loads
SELECT * EXCLUDE (load_no) FROM cleaned_post_loads
QUALIFY row_number() OVER (PARTITION BY Id ORDER BY LastActivityDate DESC, load_no DESC) = 1
