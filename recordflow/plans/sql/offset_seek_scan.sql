-- The smallest partition of purchases from its first offset + 15 on.
WITH r AS (SELECT * FROM topic_log QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1),
p AS (SELECT min("partition") AS part FROM r WHERE topic = 'purchases'),
s AS (SELECT min("offset") + 15 AS start FROM r, p WHERE topic = 'purchases' AND "partition" = p.part)
SELECT "offset", key, value, timestamp FROM r, p, s
WHERE topic = 'purchases' AND "partition" = p.part AND "offset" >= s.start
