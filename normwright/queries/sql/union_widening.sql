SELECT * FROM assignments UNION ALL BY NAME SELECT * FROM assignments_revised
