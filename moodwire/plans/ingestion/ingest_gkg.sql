SELECT * EXCLUDE (file_name)
FROM $typed_gkg
WHERE file_name LIKE '2018%.gkg.csv'
