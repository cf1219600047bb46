WITH flags AS (
    SELECT drop_id,
           coalesce(CAST(to_json(COLUMNS(* EXCLUDE (record_id, drop_id, record_key, last_modified)))
                         AS VARCHAR) NOT IN ('""', '[]', 'null'), false)
    FROM dump_records
), fields AS (
    UNPIVOT flags ON COLUMNS(* EXCLUDE (drop_id)) INTO NAME field VALUE filled
), overall AS (
    SELECT field, avg(filled::INTEGER) AS overall_rate FROM fields GROUP BY field
)
SELECT drop_id, field, count(*) AS record_count, count(*) FILTER (filled) AS filled_count,
       avg(filled::INTEGER) AS fill_rate, overall_rate
FROM fields JOIN overall USING (field)
GROUP BY drop_id, field, overall_rate
