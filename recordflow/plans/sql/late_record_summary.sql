-- Records, late records and the largest lateness behind stream time per topic and hour.
WITH r AS (SELECT * FROM topic_log QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1),
w AS (SELECT topic, timestamp, to_timestamp(floor(epoch_ms(timestamp) / 20000) * 20) AS window_start,
             max(timestamp) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM r),
l AS (SELECT *, coalesce(window_start + INTERVAL 20 SECOND + INTERVAL 86380 SECOND <= prior, false) AS late FROM w)
SELECT topic, date_trunc('hour', timestamp) AS hour, count(*) AS records, count(*) FILTER (WHERE late) AS late_records,
       max(CASE WHEN late THEN (epoch_us(prior) - epoch_us(timestamp)) / 1000000 END) AS max_delay_seconds
FROM l GROUP BY ALL
