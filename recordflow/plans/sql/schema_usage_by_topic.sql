-- Records per topic and framed schema id with subject and version.
WITH r AS (SELECT * FROM topic_log QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1), f AS (SELECT *, CASE WHEN octet_length(value) >= 5 AND substr(hex(value), 1, 2) = '00'
                    THEN ('x' || substr(hex(value), 3, 8))::BIT::INTEGER END AS schema_id FROM r),
g AS (SELECT topic, schema_id, count(*) AS records, min(timestamp) AS first_seen, max(timestamp) AS last_seen FROM f GROUP BY ALL)
SELECT topic, g.schema_id, subject, version, records, first_seen, last_seen
FROM g LEFT JOIN schema_versions s ON g.schema_id = s.schema_id
