-- Tokens of text_lines, keyed by themselves, that are dropnot equal to 'orange'.
WITH r AS (SELECT * FROM topic_log QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1),
t AS (SELECT "partition", "offset", unnest(string_split(regexp_replace(lower(replace(decode(value), 'İ', 'i̇')), '(\pL)σ(\PL|$)', '\1ς\2', 'g'), ' ')) AS tok,
             unnest(range(len(string_split(regexp_replace(lower(replace(decode(value), 'İ', 'i̇')), '(\pL)σ(\PL|$)', '\1ς\2', 'g'), ' ')))) AS pos
      FROM r WHERE topic = 'text_lines' AND value IS NOT NULL)
SELECT "partition", "offset", pos::INTEGER AS pos, tok AS key, tok AS value FROM t WHERE tok <> 'orange'
