-- Versions of each book: runs of valid records with equal name and author, in order of time.
WITH r AS (SELECT * FROM topic_log WHERE topic = 'books' QUALIFY row_number() OVER (PARTITION BY "partition", "offset") = 1),
j AS (SELECT *, decode(value) AS s FROM r WHERE value IS NOT NULL),
b AS (
SELECT timestamp, "partition", "offset", TRY_CAST(json_extract(s, '$.bookId')::VARCHAR AS BIGINT) AS bookId,
       json_extract_string(s, '$.bookName') AS bookName, json_extract_string(s, '$.bookAuthor') AS bookAuthor
FROM j
WHERE json_valid(s) AND json_type(s) = 'OBJECT' AND list_sort(json_keys(s)) = ['bookAuthor', 'bookId', 'bookName']
  AND json_type(s, '$.bookName') = 'VARCHAR' AND json_type(s, '$.bookAuthor') = 'VARCHAR'
  AND json_type(s, '$.bookId') IN ('UBIGINT', 'BIGINT') AND TRY_CAST(json_extract(s, '$.bookId')::VARCHAR AS BIGINT) IS NOT NULL),
s AS (SELECT * FROM b QUALIFY row_number() OVER (PARTITION BY bookId, timestamp ORDER BY "partition" DESC, "offset" DESC) = 1),
n AS (SELECT * FROM s QUALIFY (bookName, bookAuthor) IS DISTINCT FROM lag((bookName, bookAuthor)) OVER (PARTITION BY bookId ORDER BY timestamp))
SELECT bookId AS book_id, timestamp AS valid_from, lead(timestamp) OVER (PARTITION BY bookId ORDER BY timestamp) AS valid_to,
       bookName AS book_name, bookAuthor AS book_author
FROM n
