-- text_lines values lower-cased, key and position unchanged.
WITH r AS (SELECT * FROM topic_log QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1)
SELECT "partition", "offset", key, regexp_replace(lower(replace(decode(value), 'İ', 'i̇')), '(\pL)σ(\PL|$)', '\1ς\2', 'g') AS value FROM r WHERE topic = 'text_lines'
