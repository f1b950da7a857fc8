-- Lower-cased single-space tokens of text_lines prefixed 'app1: ', keys unchanged.
WITH r AS (SELECT * FROM topic_log QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1)
SELECT "partition", "offset", unnest(range(len(string_split(regexp_replace(lower(replace(decode(value), 'İ', 'i̇')), '(\pL)σ(\PL|$)', '\1ς\2', 'g'), ' '))))::INTEGER AS pos, key,
       'app1: ' || unnest(string_split(regexp_replace(lower(replace(decode(value), 'İ', 'i̇')), '(\pL)σ(\PL|$)', '\1ς\2', 'g'), ' ')) AS value
FROM r WHERE topic = 'text_lines' AND value IS NOT NULL
