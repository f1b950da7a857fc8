-- Valid purchases with the newest valid person record of that first name, stamped no later.
WITH r AS (SELECT * FROM topic_log WHERE topic = 'purchases' QUALIFY row_number() OVER (PARTITION BY "partition", "offset") = 1),
j AS (SELECT *, decode(value) AS s FROM r WHERE value IS NOT NULL),
ok AS (SELECT *, json_valid(s) AS v FROM j),
p AS (
  SELECT "partition", "offset", key, timestamp, json_extract_string(s, '$.firstName') AS firstName,
         TRY_CAST(json_extract(s, '$.price')::VARCHAR AS INTEGER) AS price
  FROM ok
  WHERE v AND json_type(s) = 'OBJECT' AND list_sort(json_keys(s)) = ['firstName', 'price']
    AND json_type(s, '$.firstName') = 'VARCHAR' AND json_type(s, '$.price') IN ('UBIGINT', 'BIGINT')
    AND TRY_CAST(json_extract(s, '$.price')::VARCHAR AS INTEGER) IS NOT NULL),
rp AS (SELECT * FROM topic_log WHERE topic = 'people' QUALIFY row_number() OVER (PARTITION BY "partition", "offset") = 1),
jp AS (SELECT *, decode(value) AS s FROM rp WHERE value IS NOT NULL),
known AS (
SELECT timestamp, "partition", "offset", json_extract_string(s, '$.firstName') AS firstName,
       json_extract_string(s, '$.lastName') AS lastName, TRY_CAST(json_extract(s, '$.age')::VARCHAR AS INTEGER) AS age
FROM jp
WHERE json_valid(s) AND json_type(s) = 'OBJECT' AND list_sort(json_keys(s)) = ['age', 'firstName', 'lastName']
  AND json_type(s, '$.firstName') = 'VARCHAR' AND json_type(s, '$.lastName') = 'VARCHAR'
  AND json_type(s, '$.age') IN ('UBIGINT', 'BIGINT') AND TRY_CAST(json_extract(s, '$.age')::VARCHAR AS INTEGER) IS NOT NULL),
m AS (SELECT p."partition", p."offset", p.firstName, p.price, k.lastName, k.age,
             row_number() OVER (PARTITION BY p."partition", p."offset" ORDER BY k.timestamp DESC NULLS LAST, k."partition" DESC, k."offset" DESC) AS place
      FROM p LEFT JOIN known k ON k.firstName = p.firstName AND k.timestamp <= p.timestamp)
SELECT "partition", "offset", firstName, price, lastName, age FROM m WHERE place = 1
