WITH versions AS (
    SELECT record_key, count(*) AS version_count
    FROM (SELECT DISTINCT * EXCLUDE (record_id, drop_id, last_modified) FROM dump_records)
    GROUP BY record_key
)
SELECT record_key, count(*) AS delivery_count, version_count, min(drop_id) AS first_drop_id,
       max(drop_id) AS last_drop_id, if(version_count = 1, 'repeat', 'update') AS verdict
FROM dump_records JOIN versions USING (record_key)
GROUP BY record_key, version_count
HAVING count(*) > 1
