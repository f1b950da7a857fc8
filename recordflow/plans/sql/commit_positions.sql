-- billing-app positions after processing purchases: new per purchases partition, others kept.
WITH l AS (SELECT DISTINCT * FROM consumer_commits),
x AS (SELECT group_id, topic, "partition", arg_max(next_offset, (commit_time, next_offset)) AS next_offset,
             max(commit_time) AS commit_time, count(*) AS commits FROM l GROUP BY ALL),
n AS (SELECT topic, "partition", max("offset") + 1 AS next_offset, 'new' AS source
      FROM topic_log WHERE topic = 'purchases' GROUP BY ALL)
SELECT * FROM n
UNION ALL
SELECT topic, "partition", next_offset, 'kept' AS source FROM x
WHERE group_id = 'billing-app' AND (topic, "partition") NOT IN (SELECT (topic, "partition") FROM n)
