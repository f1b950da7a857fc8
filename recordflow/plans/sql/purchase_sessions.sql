-- A customer's purchases at most 30 minutes apart are one session.
WITH r AS (SELECT * FROM topic_log WHERE topic = 'purchases' QUALIFY row_number() OVER (PARTITION BY "partition", "offset") = 1),
j AS (SELECT *, decode(value) AS s FROM r WHERE value IS NOT NULL),
ok AS (SELECT *, json_valid(s) AS v FROM j),
p AS (
  SELECT "partition", "offset", key, timestamp, json_extract_string(s, '$.firstName') AS firstName,
         TRY_CAST(json_extract(s, '$.price')::VARCHAR AS INTEGER) AS price
  FROM ok
  WHERE v AND json_type(s) = 'OBJECT' AND list_sort(json_keys(s)) = ['firstName', 'price']
    AND json_type(s, '$.firstName') = 'VARCHAR' AND json_type(s, '$.price') IN ('UBIGINT', 'BIGINT')
    AND TRY_CAST(json_extract(s, '$.price')::VARCHAR AS INTEGER) IS NOT NULL),
n AS (SELECT *, coalesce(timestamp > lag(timestamp) OVER w + INTERVAL 30 MINUTE, true) AS begins
      FROM p WINDOW w AS (PARTITION BY firstName ORDER BY timestamp)),
s AS (SELECT *, sum(begins::INTEGER) OVER (PARTITION BY firstName ORDER BY timestamp RANGE UNBOUNDED PRECEDING) AS session FROM n)
SELECT firstName, min(timestamp) AS session_start, max(timestamp) AS session_end, count(*) AS purchases, sum(price::BIGINT) AS total
FROM s GROUP BY firstName, session
