SELECT * FROM assignments WHERE false UNION ALL BY NAME SELECT * EXCLUDE (revision_note) FROM assignments_revised
