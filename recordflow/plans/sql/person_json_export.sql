-- Every roster person as compact JSON with firstName, lastName and age, nulls kept.
SELECT person_id, json_object('firstName', first_name, 'lastName', last_name, 'age', age)::VARCHAR AS value
FROM person_roster
