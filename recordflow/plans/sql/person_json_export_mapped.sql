-- Roster people through the default mapping: first_name as "name", then age as "years".
SELECT person_id, json_object('name', first_name, 'years', age)::VARCHAR AS value FROM person_roster
