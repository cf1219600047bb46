WITH rules (place, rule_name) AS (
    VALUES (1, 'title'), (2, 'authors'), (3, 'publish_date'), (4, 'pages'), (5, 'year')
), outcomes AS (
    SELECT [title_ok, authors_ok, date_ok, pages_ok, year_ok] AS passes FROM ${dated_records}
)
SELECT rule_name,
       count(*) FILTER (NOT passes[place]) AS failed_count,
       count(*) FILTER (list_position(passes, false) = place) AS first_failed_count,
       count(*) FILTER (list_bool_and(passes[:place])) AS remaining_count
FROM rules LEFT JOIN outcomes ON true
GROUP BY rule_name
