-- Records at or after each partition's end offset minus 2.
WITH r AS (SELECT * FROM topic_log QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1),
e AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM r GROUP BY ALL)
SELECT r.topic, r."partition", r."offset", r.key, r.value, r.timestamp
FROM r JOIN e USING (topic, "partition") WHERE r."offset" >= e.end_offset - 2
