-- Committed position, end offset and lag per group and committed topic partition.
WITH l AS (SELECT DISTINCT * FROM consumer_commits),
x AS (SELECT group_id, topic, "partition", arg_max(next_offset, (commit_time, next_offset)) AS next_offset,
             max(commit_time) AS commit_time, count(*) AS commits FROM l GROUP BY ALL),
e AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM topic_log GROUP BY ALL)
SELECT group_id, x.topic, x."partition", next_offset AS committed, end_offset, end_offset - next_offset AS lag
FROM x LEFT JOIN e USING (topic, "partition")
