-- Earliest offset stamped at or after each midnight of 2026-03-02..08, per topic partition.
WITH r AS (SELECT * FROM topic_log QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1),
t AS (SELECT unnest(range(TIMESTAMPTZ '2026-03-02 00:00:00+00', TIMESTAMPTZ '2026-03-09 00:00:00+00', INTERVAL 1 DAY)) AS at),
p AS (SELECT DISTINCT topic, "partition" FROM r)
SELECT p.topic, p."partition", t.at,
       (SELECT min("offset") FROM r WHERE r.topic = p.topic AND r."partition" = p."partition" AND r.timestamp >= t.at) AS "offset",
       (SELECT arg_min(timestamp, "offset") FROM r WHERE r.topic = p.topic AND r."partition" = p."partition" AND r.timestamp >= t.at) AS timestamp
FROM p, t
