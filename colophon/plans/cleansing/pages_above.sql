SELECT record_id, number_of_pages FROM dump_records WHERE number_of_pages >= 21
