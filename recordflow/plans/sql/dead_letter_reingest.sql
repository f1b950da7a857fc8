-- The first 10 dead letters by partition and offset, as values for purchases.
WITH r AS (SELECT * FROM topic_log QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1), d AS (SELECT * FROM r WHERE topic = 'dead_letters'),
t AS (SELECT "partition", "offset", value FROM d ORDER BY "partition", "offset" LIMIT 10)
SELECT (row_number() OVER (ORDER BY "partition", "offset"))::INTEGER AS rank, "partition" AS source_partition,
       "offset" AS source_offset, 'purchases' AS topic, value FROM t
