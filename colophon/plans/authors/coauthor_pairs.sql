WITH credit AS (SELECT * FROM ${credits})
SELECT a.author_id AS author_a, b.author_id AS author_b, count(*) AS record_count
FROM credit a JOIN credit b ON a.record_id = b.record_id AND a.author_id < b.author_id
GROUP BY ALL
