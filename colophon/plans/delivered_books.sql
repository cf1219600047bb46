-- The books among the landed records.
WITH source AS (SELECT * FROM dump_records)
SELECT * FROM ${books_of_source}
