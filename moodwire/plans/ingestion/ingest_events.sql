SELECT * EXCLUDE (file_name)
FROM $typed_events
WHERE file_name LIKE '2018%.export.csv'
