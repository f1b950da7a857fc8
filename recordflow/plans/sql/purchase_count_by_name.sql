-- Purchases per string firstName found in strict JSON values.
WITH r AS (SELECT * FROM topic_log WHERE topic = 'purchases' QUALIFY row_number() OVER (PARTITION BY "partition", "offset") = 1),
n AS (SELECT *, CASE WHEN value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
                      AND json_type(decode(value), '$.firstName') = 'VARCHAR'
                     THEN json_extract_string(decode(value), '$.firstName') END AS firstName FROM r)
SELECT firstName, count(*) AS count FROM n WHERE firstName IS NOT NULL GROUP BY firstName
