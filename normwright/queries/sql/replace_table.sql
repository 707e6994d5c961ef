SELECT * EXCLUDE (item, kind) FROM assigned
