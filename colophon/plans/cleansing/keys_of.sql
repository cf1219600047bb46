SELECT record_id, [entry.key FOR entry IN authors] AS authors,
       [entry.key FOR entry IN languages] AS languages
FROM dump_records
