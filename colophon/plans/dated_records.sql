-- The landed records with their year, their main author and the cleansing rules they pass.
WITH source AS (SELECT * FROM dump_records)
SELECT * FROM ${dated_source}
