SELECT record_id, drop_id, title, publish_date, number_of_pages
FROM dump_records
WHERE length(title) > 0 AND authors IS NOT NULL AND length(publish_date) > 0
  AND number_of_pages >= 21
