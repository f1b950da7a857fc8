-- Records of text_lines and dead_letters, each once.
WITH r AS (SELECT * FROM topic_log QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1)
SELECT topic, "partition", "offset", key, value FROM r WHERE topic IN ('text_lines', 'dead_letters')
