-- Purchases per UTF-8 key and 20 s window, late records and null keys or values left out.
WITH r AS (SELECT * FROM topic_log QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1), l AS (SELECT *, to_timestamp(floor(epoch_ms(timestamp) / 20000) * 20) AS window_start,
             max(timestamp) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM r),
ok AS (SELECT * FROM l WHERE NOT coalesce(window_start + INTERVAL 20 SECOND + INTERVAL 86380 SECOND <= prior, false))
SELECT decode(key) AS key, window_start, window_start + INTERVAL 20 SECOND AS window_end, count(*) AS count
FROM ok WHERE topic = 'purchases' AND key IS NOT NULL AND value IS NOT NULL GROUP BY ALL
