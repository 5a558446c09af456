-- All delivered rows of real posts. The lower the precedence, the newer the version; DESC sorts nulls last.
SELECT *, row_number() OVER (
    PARTITION BY id
    ORDER BY ifnull(last_activity_date, creation_date) DESC, post_type_id DESC, accepted_answer_id DESC,
             creation_date DESC, last_edit_date DESC, last_activity_date DESC, closed_date DESC,
             community_owned_date DESC, owner_user_id DESC, owner_display_name DESC, last_editor_user_id DESC,
             last_editor_display_name DESC, score DESC, view_count DESC, answer_count DESC, comment_count DESC,
             favorite_count DESC, body DESC, title DESC, tags DESC, content_license DESC, parent_id DESC
) AS precedence
FROM (SELECT *, 0 AS load_no FROM raw_posts UNION ALL FROM post_reloads)
WHERE id <> 1000000001 AND id <> 1000000010
