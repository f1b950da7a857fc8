-- Roster people as JSON with the names of missing required fields.
WITH p AS (
  SELECT person_id, json_object('firstName', first_name, 'lastName', last_name, 'age', age)::VARCHAR AS value,
         list_filter([CASE WHEN first_name IS NULL THEN 'firstName' END, CASE WHEN last_name IS NULL THEN 'lastName' END,
                      CASE WHEN age IS NULL THEN 'age' END], lambda x: x IS NOT NULL) AS missing
  FROM person_roster)
SELECT person_id, value, len(missing) = 0 AS valid, CASE WHEN len(missing) > 0 THEN array_to_string(missing, ',') END AS reason
FROM p
