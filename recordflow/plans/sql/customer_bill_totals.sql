-- Per customer (firstName as written): valid purchases and the 64-bit sum of prices.
WITH r AS (SELECT * FROM topic_log WHERE topic = 'purchases' QUALIFY row_number() OVER (PARTITION BY "partition", "offset") = 1),
j AS (SELECT *, decode(value) AS s FROM r WHERE value IS NOT NULL),
ok AS (SELECT *, json_valid(s) AS v FROM j),
p AS (
  SELECT "partition", "offset", key, timestamp, json_extract_string(s, '$.firstName') AS firstName,
         TRY_CAST(json_extract(s, '$.price')::VARCHAR AS INTEGER) AS price
  FROM ok
  WHERE v AND json_type(s) = 'OBJECT' AND list_sort(json_keys(s)) = ['firstName', 'price']
    AND json_type(s, '$.firstName') = 'VARCHAR' AND json_type(s, '$.price') IN ('UBIGINT', 'BIGINT')
    AND TRY_CAST(json_extract(s, '$.price')::VARCHAR AS INTEGER) IS NOT NULL)
SELECT firstName, count(*) AS purchases, sum(price::BIGINT) AS total FROM p GROUP BY firstName
