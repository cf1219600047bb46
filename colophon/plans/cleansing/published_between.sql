SELECT record_id, publish_year FROM ${dated_records} WHERE year_ok
