-- Records of the people and books topics.
WITH r AS (SELECT * FROM topic_log QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1)
SELECT topic, "partition", "offset", key, value, timestamp FROM r WHERE topic IN ('people', 'books')
