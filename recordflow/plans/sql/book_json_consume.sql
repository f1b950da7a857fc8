-- Valid books: strict JSON objects with exactly bookId (64-bit integer), bookName and bookAuthor (strings).
WITH r AS (SELECT * FROM topic_log WHERE topic = 'books' QUALIFY row_number() OVER (PARTITION BY "partition", "offset") = 1),
j AS (SELECT *, decode(value) AS s FROM r WHERE value IS NOT NULL)
SELECT "partition", "offset", TRY_CAST(json_extract(s, '$.bookId')::VARCHAR AS BIGINT) AS bookId,
       json_extract_string(s, '$.bookName') AS bookName, json_extract_string(s, '$.bookAuthor') AS bookAuthor
FROM j
WHERE json_valid(s) AND json_type(s) = 'OBJECT' AND list_sort(json_keys(s)) = ['bookAuthor', 'bookId', 'bookName']
  AND json_type(s, '$.bookName') = 'VARCHAR' AND json_type(s, '$.bookAuthor') = 'VARCHAR'
  AND json_type(s, '$.bookId') IN ('UBIGINT', 'BIGINT') AND TRY_CAST(json_extract(s, '$.bookId')::VARCHAR AS BIGINT) IS NOT NULL
