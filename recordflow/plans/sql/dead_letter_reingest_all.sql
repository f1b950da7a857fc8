-- Every dead letter's value for purchases.
WITH r AS (SELECT * FROM topic_log QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1), d AS (SELECT * FROM r WHERE topic = 'dead_letters')
SELECT "partition" AS source_partition, "offset" AS source_offset, 'purchases' AS topic, value FROM d
