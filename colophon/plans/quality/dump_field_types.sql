WITH members AS (
    SELECT line_id, drop_id, member.key AS field,
           CASE member.type WHEN 'VARCHAR' THEN 'string'
                            WHEN 'BIGINT' THEN 'integer'
                            WHEN 'UBIGINT' THEN 'integer'
                            WHEN 'DOUBLE' THEN 'float'
                            ELSE lower(member.type) END AS json_type
    FROM ${line_objects}, json_each(object) AS member
), drifting AS (
    SELECT field, count(DISTINCT json_type) FILTER (json_type <> 'null') > 1 AS mixed
    FROM members GROUP BY field
)
SELECT field, json_type, count(DISTINCT line_id) AS line_count, min(drop_id) AS first_drop_id, mixed
FROM members JOIN drifting USING (field)
GROUP BY field, json_type, mixed
