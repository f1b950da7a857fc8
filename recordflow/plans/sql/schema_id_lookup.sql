-- Framed records' schema ids resolved against the registry.
WITH r AS (SELECT * FROM topic_log QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1), f AS (SELECT *, CASE WHEN octet_length(value) >= 5 AND substr(hex(value), 1, 2) = '00'
                    THEN ('x' || substr(hex(value), 3, 8))::BIT::INTEGER END AS schema_id FROM r)
SELECT topic, "partition", "offset", f.schema_id, subject, version, schema_type, deleted, s.schema_id IS NOT NULL AS known
FROM f LEFT JOIN schema_versions s ON f.schema_id = s.schema_id
WHERE topic IN ('readings_avro', 'evolution_avro', 'framed_json', 'evolving_json') AND value IS NOT NULL
