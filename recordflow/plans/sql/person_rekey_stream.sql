-- Valid people keyed by 'first last' with the age as text.
WITH r AS (SELECT * FROM topic_log QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1), j AS (SELECT "partition", "offset", decode(value) AS s FROM r WHERE topic = 'people' AND value IS NOT NULL),
p AS (SELECT "partition", "offset", json_extract_string(s, '$.firstName') AS firstName,
             json_extract_string(s, '$.lastName') AS lastName, TRY_CAST(json_extract(s, '$.age')::VARCHAR AS INTEGER) AS age
      FROM j
      WHERE json_valid(s) AND json_type(s) = 'OBJECT' AND list_sort(json_keys(s)) = ['age', 'firstName', 'lastName']
        AND json_type(s, '$.firstName') = 'VARCHAR' AND json_type(s, '$.lastName') = 'VARCHAR'
        AND json_type(s, '$.age') IN ('UBIGINT', 'BIGINT') AND TRY_CAST(json_extract(s, '$.age')::VARCHAR AS INTEGER) IS NOT NULL)
SELECT "partition", "offset", firstName || ' ' || lastName AS key, age::VARCHAR AS value FROM p
