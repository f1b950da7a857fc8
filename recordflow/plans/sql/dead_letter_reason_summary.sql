-- Dead letters per distinct 'error' header value and first 'source-topic' header.
WITH r AS (SELECT * FROM topic_log QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1), d AS (SELECT * FROM r WHERE topic = 'dead_letters'),
e AS (SELECT "offset", "partition", timestamp,
             list_distinct(list_transform(list_filter(coalesce(headers, []), lambda h: h.key = 'error'), lambda h: decode(h.value))) AS reasons,
             list_transform(list_filter(coalesce(headers, []), lambda h: h.key = 'source-topic'), lambda h: decode(h.value))[1] AS source
      FROM d),
u AS (SELECT unnest(CASE WHEN len(reasons) = 0 THEN [NULL] ELSE reasons END) AS reason, source, timestamp FROM e)
SELECT reason, source, count(*) AS records, min(timestamp) AS first_seen, max(timestamp) AS last_seen FROM u GROUP BY ALL
