SELECT record_id, publish_date FROM dump_records WHERE length(publish_date) > 0
