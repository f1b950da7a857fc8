-- Producer-retry copies: equal key, value, timestamp and headers to the previous record of the partition.
WITH r AS (SELECT * FROM topic_log QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1),
p AS (SELECT topic, "partition", "offset",
             lag("offset") OVER w IS NOT NULL
             AND key IS NOT DISTINCT FROM lag(key) OVER w AND value IS NOT DISTINCT FROM lag(value) OVER w
             AND timestamp IS NOT DISTINCT FROM lag(timestamp) OVER w
             AND headers IS NOT DISTINCT FROM lag(headers) OVER w AS copy
      FROM r WINDOW w AS (PARTITION BY topic, "partition" ORDER BY "offset")),
o AS (SELECT *, max(CASE WHEN NOT copy THEN "offset" END) OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS original_offset FROM p)
SELECT topic, "partition", "offset", original_offset FROM o WHERE copy
