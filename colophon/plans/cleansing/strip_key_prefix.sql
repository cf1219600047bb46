SELECT record_id, authors[1].key AS author_key,
       regexp_replace(authors[1].key, '/authors/', '', 'g') AS author_id
FROM dump_records
