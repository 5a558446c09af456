-- All delivered rows of real posts with Silver's columns.
-- uses: ranked_post_versions
SELECT id AS Id, try_cast(post_type_id AS INTEGER) AS PostTypeId,
       accepted_answer_id::VARCHAR AS AcceptedAnswerId_clean,
       creation_date AS CreationDate, last_edit_date AS LastEditDate, last_activity_date AS LastActivityDate,
       closed_date AS ClosedDate, community_owned_date AS CommunityOwnedDate,
       owner_user_id::VARCHAR AS OwnerUserId_clean, decode(owner_display_name) AS OwnerDisplayName,
       last_editor_user_id::VARCHAR AS LastEditorUserId, decode(last_editor_display_name) AS LastEditorDisplayName,
       score AS Score, view_count AS ViewCount, answer_count AS AnswerCount, comment_count AS CommentCount,
       favorite_count AS FavoriteCount,
       decode(body) AS Body, decode(title) AS Title, decode(tags) AS Tags, decode(content_license) AS ContentLicense,
       parent_id::VARCHAR AS ParentId_clean,
       strftime(creation_date, '%Y-%m-%d') AS creation_date_str, year(creation_date)::INTEGER AS year,
       source_year, load_no, precedence
FROM ranked_post_versions
