WITH judged AS (
    SELECT line_id, object IS NULL AS broken,
           (json_type(object, 'number_of_pages') <> 'NULL'
                AND (json_type(object, 'number_of_pages') NOT IN ('BIGINT', 'UBIGINT')
                     OR try_cast(object ->> 'number_of_pages' AS BIGINT) IS NULL))
           OR json_type(object, 'authors') NOT IN ('ARRAY', 'NULL')
           OR NOT list_has_all(['OBJECT', 'NULL'], json_type(object, '$.authors[*]')) AS mistyped
    FROM ${line_objects}
)
SELECT drop_id, file_name, count(line_id) AS line_count,
       count(*) FILTER (trim(line, ' ') = '') AS blank_count,
       count(*) FILTER (broken) AS broken_count,
       count(*) FILTER (mistyped) AS mistyped_count
FROM dump_lines LEFT JOIN judged USING (line_id) FULL JOIN dump_drops USING (drop_id)
GROUP BY ALL
