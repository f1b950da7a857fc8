-- Big-endian integer keys of readings_avro (4 bytes) and evolution_avro (8 bytes).
WITH r AS (SELECT * FROM topic_log QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1),
k AS (SELECT topic, "partition", "offset", key, upper(hex(key)) AS key_hex,
             CASE WHEN topic = 'readings_avro' THEN 4 ELSE 8 END AS width FROM r
      WHERE topic IN ('readings_avro', 'evolution_avro'))
SELECT topic, "partition", "offset", CASE WHEN key IS NOT NULL THEN key_hex END AS key_hex,
       CASE WHEN octet_length(key) = width AND width = 4 THEN ('x' || key_hex)::BIT::INTEGER::BIGINT
            WHEN octet_length(key) = width AND width = 8 THEN ('x' || key_hex)::BIT::BIGINT END AS key_value
FROM k
