-- The Parquet files of every dataset folder.
SELECT split_part(object_path, '/', 2) AS dataset, object_path, size_bytes
FROM bronze_objects
WHERE object_path LIKE 'bronze/%/%.parquet' AND dataset <> ''
