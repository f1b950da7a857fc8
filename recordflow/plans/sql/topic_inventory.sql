-- First offset, end offset and distinct offsets per topic partition.
SELECT topic, "partition", min("offset") AS first_offset, max("offset") + 1 AS end_offset,
       count(DISTINCT "offset") AS records
FROM topic_log GROUP BY topic, "partition"
