-- Each partition from its first offset stamped at or after 2026-03-05 00:00 UTC.
WITH r AS (SELECT * FROM topic_log QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1),
s AS (SELECT topic, "partition", min("offset") AS start FROM r
      WHERE timestamp >= TIMESTAMPTZ '2026-03-05 00:00:00+00' GROUP BY ALL)
SELECT r.topic, r."partition", r."offset", r.timestamp FROM r JOIN s USING (topic, "partition") WHERE r."offset" >= s.start
