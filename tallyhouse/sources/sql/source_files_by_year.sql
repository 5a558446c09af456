-- The files of posts and votes, once for each source year that their path names between separators.
-- uses: source_files
SELECT dataset, year, object_path, size_bytes
FROM (SELECT *, unnest([2022, 2023]) AS year FROM source_files)
WHERE dataset IN ('posts', 'votes') AND contains(translate(object_path, '_\.', '///'), '/' || year || '/')
