SELECT record_id, title FROM dump_records WHERE length(title) > 0
