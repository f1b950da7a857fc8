-- Every distinct record of the archive, columns unchanged.
WITH r AS (SELECT * FROM topic_log QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1)
SELECT key, value, topic, "partition", "offset", timestamp, timestampType, headers FROM r
