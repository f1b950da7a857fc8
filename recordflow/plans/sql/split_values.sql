-- One row per single-space token of text_lines, case unchanged.
WITH r AS (SELECT * FROM topic_log QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1)
SELECT "partition", "offset", unnest(range(len(string_split(decode(value), ' '))))::INTEGER AS pos, key,
       unnest(string_split(decode(value), ' ')) AS token
FROM r WHERE topic = 'text_lines' AND value IS NOT NULL
