WITH RECURSIVE credit AS (
    SELECT * FROM ${credits}
), links AS (
    SELECT DISTINCT a.author_id AS one, b.author_id AS other
    FROM credit a JOIN credit b USING (record_id)
), groups (author_id, group_id) USING KEY (author_id) AS (
    SELECT DISTINCT author_id, author_id FROM credit
    UNION ALL
    SELECT other, min(changed.group_id)
    FROM groups changed
    JOIN links ON one = changed.author_id
    JOIN recurring.groups known ON known.author_id = other
    WHERE changed.group_id < known.group_id
    GROUP BY other
)
SELECT author_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM groups
