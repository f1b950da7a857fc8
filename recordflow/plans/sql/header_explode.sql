-- One row per header of every record, in header order.
WITH r AS (SELECT * FROM topic_log QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1)
SELECT topic, "partition", "offset", (generate_subscripts(headers, 1) - 1)::INTEGER AS pos,
       unnest(headers).key AS name, unnest(headers).value AS value
FROM r WHERE len(headers) > 0
