-- The books in the dump's lines.
WITH source AS (SELECT * FROM ${line_records})
SELECT * FROM ${books_of_source}
