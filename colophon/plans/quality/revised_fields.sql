WITH versions AS (
    SELECT record_key,
           row_number() OVER (PARTITION BY record_key
                              ORDER BY latest_revision NULLS FIRST, record_id)
               AS version,
           coalesce(CAST(to_json(COLUMNS(* EXCLUDE (record_id, drop_id, record_key, last_modified)))
                         AS VARCHAR), 'null')
    FROM dump_records
    WHERE record_key IS NOT NULL
), texts AS (
    SELECT * REPLACE (if(text IN ('""', '[]', 'null'), '', text) AS text)
    FROM (UNPIVOT versions ON COLUMNS(* EXCLUDE (record_key, version)) INTO NAME field VALUE text)
), ends AS (
    SELECT field, arg_min(text, version) AS old, arg_max(text, version) AS new
    FROM texts GROUP BY record_key, field
)
SELECT field, count(*) FILTER (old = '') AS filled_count,
       count(*) FILTER (new = '') AS emptied_count,
       count(*) FILTER (old <> '' AND new <> '') AS altered_count
FROM ends
WHERE old <> new
GROUP BY field
