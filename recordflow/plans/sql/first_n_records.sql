-- 15 records of the smallest purchases partition from its first offset + 15, in offset order.
WITH r AS (SELECT * FROM topic_log QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1),
p AS (SELECT min("partition") AS part FROM r WHERE topic = 'purchases'),
s AS (SELECT min("offset") + 15 AS start FROM r, p WHERE topic = 'purchases' AND "partition" = p.part),
t AS (SELECT "offset", key, value FROM r, p, s
      WHERE topic = 'purchases' AND "partition" = p.part AND "offset" >= s.start ORDER BY "offset" LIMIT 15)
SELECT (row_number() OVER (ORDER BY "offset"))::INTEGER AS rank, "offset", key, value FROM t
