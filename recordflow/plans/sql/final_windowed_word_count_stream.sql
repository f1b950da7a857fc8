-- Words per closed 20 s window (end + 86,380 s at or before the newest text_lines timestamp).
WITH r AS (SELECT * FROM topic_log QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1), l AS (SELECT *, to_timestamp(floor(epoch_ms(timestamp) / 20000) * 20) AS window_start,
             max(timestamp) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM r),
ok AS (SELECT * FROM l WHERE NOT coalesce(window_start + INTERVAL 20 SECOND + INTERVAL 86380 SECOND <= prior, false)), t AS (SELECT window_start, unnest(string_split(regexp_replace(lower(replace(decode(value), 'İ', 'i̇')), '(\pL)σ(\PL|$)', '\1ς\2', 'g'), ' ')) AS word FROM ok WHERE topic = 'text_lines' AND value IS NOT NULL),
m AS (SELECT max(timestamp) AS newest FROM r WHERE topic = 'text_lines')
SELECT word, window_start, count(*) AS count FROM t, m
WHERE window_start + INTERVAL 20 SECOND + INTERVAL 86380 SECOND <= m.newest GROUP BY ALL
