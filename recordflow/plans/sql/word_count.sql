-- Occurrences of each lower-cased single-space token of text_lines.
-- Lower-casing follows the Unicode default mapping: final sigma and dotted capital I.
WITH r AS (SELECT * FROM topic_log QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1)
SELECT w AS word, count(*) AS count
FROM (SELECT unnest(string_split(regexp_replace(lower(replace(decode(value), 'İ', 'i̇')), '(\pL)σ(\PL|$)', '\1ς\2', 'g'), ' ')) AS w FROM r WHERE topic = 'text_lines' AND value IS NOT NULL)
GROUP BY w
