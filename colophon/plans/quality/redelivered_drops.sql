WITH contents AS (
    SELECT drop_id, line, count(*) OVER (PARTITION BY drop_id) AS size
    FROM (SELECT DISTINCT drop_id, line FROM dump_lines WHERE trim(line, ' ') <> '')
)
SELECT a.drop_id AS drop_a, b.drop_id AS drop_b, count(*) AS shared_lines,
       count(*) / b.size AS resent_share, count(*) = a.size AND count(*) = b.size AS identical
FROM contents a JOIN contents b ON a.line = b.line AND a.drop_id < b.drop_id
GROUP BY a.drop_id, b.drop_id, a.size, b.size
