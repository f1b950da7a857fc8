-- Records, producer-retry copies and their share per topic.
WITH r AS (SELECT * FROM topic_log QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1),
c AS (SELECT topic, lag("offset") OVER w IS NOT NULL
             AND key IS NOT DISTINCT FROM lag(key) OVER w AND value IS NOT DISTINCT FROM lag(value) OVER w
             AND timestamp IS NOT DISTINCT FROM lag(timestamp) OVER w
             AND headers IS NOT DISTINCT FROM lag(headers) OVER w AS copy
      FROM r WINDOW w AS (PARTITION BY topic, "partition" ORDER BY "offset"))
SELECT topic, count(*) AS records, count(*) FILTER (WHERE copy) AS retry_copies,
       count(*) FILTER (WHERE copy) / count(*) AS retry_rate
FROM c GROUP BY topic
