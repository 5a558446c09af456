-- What each dataset folder holds.
WITH objects AS (
    SELECT split_part(object_path, '/', 2) AS dataset, *, object_path LIKE '%.parquet' AS is_parquet
    FROM bronze_objects
    WHERE object_path LIKE 'bronze/%/%' AND dataset <> ''
)
SELECT dataset,
       CASE WHEN count(object_path) = 0 THEN 'missing'
            WHEN max(object_path) = 'bronze/' || dataset || '/' THEN 'empty'
            WHEN NOT bool_or(is_parquet) THEN 'no_parquet'
            ELSE 'ok' END AS status,
       count(*) FILTER (is_parquet) AS parquet_files,
       coalesce(sum(size_bytes) FILTER (is_parquet), 0)::BIGINT AS parquet_bytes
FROM objects FULL JOIN (VALUES ('posts'), ('votes')) AS expected(dataset) USING (dataset)
GROUP BY dataset
