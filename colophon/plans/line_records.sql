-- The raw fields of each line that is not blank.
SELECT * EXCLUDE (object) FROM ${line_fields}
