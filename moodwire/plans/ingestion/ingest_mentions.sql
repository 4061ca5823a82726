SELECT * EXCLUDE (file_name)
FROM $typed_mentions
WHERE file_name LIKE '2018%.mentions.csv'
