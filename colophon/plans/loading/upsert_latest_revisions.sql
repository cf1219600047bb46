SELECT record_key, record_id, drop_id, latest_revision, title, number_of_pages, publish_date
FROM dump_records
WHERE record_key IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY record_key ORDER BY latest_revision DESC NULLS LAST, record_id DESC
) = 1
