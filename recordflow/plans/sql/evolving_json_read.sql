-- Framed JSON of evolving_json read under any registered version of its subject.
WITH r AS (SELECT * FROM topic_log QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1), f AS (SELECT *, CASE WHEN octet_length(value) >= 5 AND substr(hex(value), 1, 2) = '00'
                    THEN ('x' || substr(hex(value), 3, 8))::BIT::INTEGER END AS schema_id FROM r),
v AS (SELECT f.*, s.version, decode(value[6:]) AS s FROM f JOIN schema_versions s ON f.schema_id = s.schema_id
      WHERE topic = 'evolving_json' AND value IS NOT NULL AND subject = 'evolving_json-value')
SELECT "partition", "offset", version,
       CASE WHEN json_type(s, '$.field1') = 'VARCHAR' THEN json_extract_string(s, '$.field1') END AS field1,
       CASE WHEN json_type(s, '$.field2') = 'VARCHAR' THEN json_extract_string(s, '$.field2') END AS field2
FROM v WHERE json_valid(s) AND json_type(s) = 'OBJECT'
