-- Records that lie in two or more of the ranges between a group's commits.
WITH c AS (SELECT group_id, topic, "partition", commit_time, max(next_offset) AS upto FROM consumer_commits GROUP BY ALL),
m AS (SELECT *, coalesce(lag(upto) OVER (PARTITION BY group_id, topic, "partition" ORDER BY commit_time), 0) AS since FROM c),
r AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_log)
SELECT group_id, topic, "partition", "offset", count(*) AS times
FROM r JOIN m USING (topic, "partition") WHERE "offset" >= since AND "offset" < upto
GROUP BY ALL HAVING count(*) > 1
