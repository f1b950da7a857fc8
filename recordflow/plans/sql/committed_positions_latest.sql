-- Each group's latest commit per topic partition and its number of distinct commits.
WITH l AS (SELECT DISTINCT * FROM consumer_commits),
x AS (SELECT group_id, topic, "partition", arg_max(next_offset, (commit_time, next_offset)) AS next_offset,
             max(commit_time) AS commit_time, count(*) AS commits FROM l GROUP BY ALL)
SELECT group_id, topic, "partition", next_offset, commit_time, commits FROM x
