-- Valid people: strict JSON objects with exactly firstName, lastName (strings) and age (32-bit integer).
WITH r AS (SELECT * FROM topic_log WHERE topic = 'people' QUALIFY row_number() OVER (PARTITION BY "partition", "offset") = 1),
j AS (SELECT *, decode(value) AS s FROM r WHERE value IS NOT NULL)
SELECT "partition", "offset", json_extract_string(s, '$.firstName') AS firstName,
       json_extract_string(s, '$.lastName') AS lastName, TRY_CAST(json_extract(s, '$.age')::VARCHAR AS INTEGER) AS age
FROM j
WHERE json_valid(s) AND json_type(s) = 'OBJECT' AND list_sort(json_keys(s)) = ['age', 'firstName', 'lastName']
  AND json_type(s, '$.firstName') = 'VARCHAR' AND json_type(s, '$.lastName') = 'VARCHAR'
  AND json_type(s, '$.age') IN ('UBIGINT', 'BIGINT') AND TRY_CAST(json_extract(s, '$.age')::VARCHAR AS INTEGER) IS NOT NULL
