-- text_lines keys and values as written to text_lines_copy.
WITH r AS (SELECT * FROM topic_log QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1)
SELECT key, value, 'text_lines_copy' AS topic FROM r WHERE topic = 'text_lines'
