-- Purchases records at or past billing-app's position; uncommitted partitions whole.
WITH r AS (SELECT * FROM topic_log QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1), l AS (SELECT DISTINCT * FROM consumer_commits),
x AS (SELECT group_id, topic, "partition", arg_max(next_offset, (commit_time, next_offset)) AS next_offset,
             max(commit_time) AS commit_time, count(*) AS commits FROM l GROUP BY ALL)
SELECT r.topic, r."partition", r."offset", r.key, r.value
FROM r LEFT JOIN (SELECT * FROM x WHERE group_id = 'billing-app') c USING (topic, "partition")
WHERE r.topic = 'purchases' AND (c.next_offset IS NULL OR r."offset" >= c.next_offset)
