SELECT record_id, authors[1].key AS author_key FROM dump_records
