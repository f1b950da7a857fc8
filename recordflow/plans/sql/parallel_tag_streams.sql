-- Tokens of text_lines tagged 'app1: ' and of dead_letters tagged 'app2: '.
WITH r AS (SELECT * FROM topic_log QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1),
a AS (SELECT CASE topic WHEN 'text_lines' THEN 'app1' ELSE 'app2' END AS app, * FROM r
      WHERE topic IN ('text_lines', 'dead_letters') AND value IS NOT NULL)
SELECT app, topic, "partition", "offset", unnest(range(len(string_split(regexp_replace(lower(replace(decode(value), 'İ', 'i̇')), '(\pL)σ(\PL|$)', '\1ς\2', 'g'), ' '))))::INTEGER AS pos,
       app || ': ' || unnest(string_split(regexp_replace(lower(replace(decode(value), 'İ', 'i̇')), '(\pL)σ(\PL|$)', '\1ς\2', 'g'), ' ')) AS value
FROM a
