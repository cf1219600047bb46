SELECT phrase_id, count(title) AS book_count, count(DISTINCT author_id) AS author_count,
       max(publish_year) AS newest_year
FROM title_phrases LEFT JOIN stored_books ON phrase <> '' AND contains(lower(title), lower(phrase))
GROUP BY phrase_id
