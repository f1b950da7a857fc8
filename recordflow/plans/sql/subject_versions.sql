-- Live versions per subject with the latest one, its id and type.
SELECT subject, list_sort(list(version)) AS versions, max(version) AS latest_version,
       arg_max(schema_id, version) AS latest_schema_id, arg_max(schema_type, version) AS latest_type
FROM schema_versions WHERE NOT deleted GROUP BY subject
