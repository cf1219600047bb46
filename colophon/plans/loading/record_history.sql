SELECT record_key, CAST(row_number() OVER in_time AS INTEGER) AS version, moment AS from_drop_id,
       lead(moment) OVER in_time AS to_drop_id, record_id, latest_revision, title, number_of_pages,
       publish_date
FROM ${version_starts}
WINDOW in_time AS (PARTITION BY record_key ORDER BY moment)
