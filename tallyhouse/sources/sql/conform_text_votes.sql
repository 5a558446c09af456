-- The text delivery of votes with types; unreadable values are null and named in bad_columns.
WITH parsed AS (
    SELECT [id, post_id, vote_type_id, creation_date, user_id, bounty_amount].apply(lambda v: trim(v, ' ')) AS texts,
           texts.apply(lambda v: if(regexp_full_match(v, '-?[0-9]+(\.0)?'), split_part(v, '.', 1), NULL)) AS digits,
           if(
               regexp_full_match(texts[4], '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?Z?)?')
                   AND texts[4] NOT LIKE '0000%',
               try_cast(rtrim(texts[4], 'Z') AS TIMESTAMP),
               NULL
           ) AS moment,
           source_year
    FROM text_votes
)
SELECT try_cast(digits[1] AS BIGINT) AS id,
       try_cast(digits[2] AS BIGINT) AS post_id,
       try_cast(digits[3] AS INTEGER) AS vote_type_id,
       moment AS creation_date,
       try_cast(digits[5] AS BIGINT) AS user_id,
       try_cast(digits[6] AS INTEGER) AS bounty_amount,
       source_year,
       concat_ws(
           ',',
           if(texts[1] <> '' AND id IS NULL, 'id', NULL),
           if(texts[2] <> '' AND post_id IS NULL, 'post_id', NULL),
           if(texts[3] <> '' AND vote_type_id IS NULL, 'vote_type_id', NULL),
           if(texts[4] <> '' AND creation_date IS NULL, 'creation_date', NULL),
           if(texts[5] <> '' AND user_id IS NULL, 'user_id', NULL),
           if(texts[6] <> '' AND bounty_amount IS NULL, 'bounty_amount', NULL)
       ) AS bad_columns
FROM parsed
