-- Records, value bytes and share of the topic's records per topic partition.
WITH r AS (SELECT * FROM topic_log QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1),
p AS (SELECT topic, "partition", count(*) AS records, sum(coalesce(octet_length(value), 0)) AS value_bytes FROM r GROUP BY ALL)
SELECT *, records / sum(records) OVER (PARTITION BY topic) AS share FROM p
