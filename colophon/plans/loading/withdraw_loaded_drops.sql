WITH source AS (SELECT * FROM dump_records WHERE drop_id NOT IN (14, 23))
SELECT * FROM stored_books UNION ALL SELECT * FROM ${books_of_source}
