SELECT record_id, CAST(len(authors) AS INTEGER) AS author_count
FROM dump_records
WHERE authors IS NOT NULL
