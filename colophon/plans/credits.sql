-- Each landed record once for each author it credits.
SELECT DISTINCT record_id, replace(entry.key, '/authors/', '') AS author_id
FROM (SELECT record_id, unnest(authors) AS entry FROM dump_records)
WHERE replace(entry.key, '/authors/', '') <> ''
