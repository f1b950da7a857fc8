-- Records flagged late: window end + 86,380 s at or before the largest earlier timestamp of the partition.
WITH r AS (SELECT * FROM topic_log QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1),
w AS (SELECT topic, "partition", "offset", timestamp,
             to_timestamp(floor(epoch_ms(timestamp) / 20000) * 20) AS window_start,
             max(timestamp) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM r)
SELECT topic, "partition", "offset", window_start,
       coalesce(window_start + INTERVAL 20 SECOND + INTERVAL 86380 SECOND <= prior, false) AS late
FROM w
