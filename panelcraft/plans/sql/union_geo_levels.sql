-- State and national pulls appended by column name.
SELECT * FROM landed_state_pull
UNION ALL BY NAME
SELECT * FROM landed_national_pull
