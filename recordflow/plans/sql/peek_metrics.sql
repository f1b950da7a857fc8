-- Per-topic records, null keys and values, value bytes and time bounds.
WITH r AS (SELECT * FROM topic_log QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1)
SELECT topic, count(*) AS records, count(*) FILTER (WHERE key IS NULL) AS null_keys,
       count(*) FILTER (WHERE value IS NULL) AS null_values, sum(coalesce(octet_length(value), 0)) AS value_bytes,
       min(timestamp) AS min_ts, max(timestamp) AS max_ts
FROM r GROUP BY topic
