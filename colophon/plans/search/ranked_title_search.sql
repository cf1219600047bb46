WITH titles AS (
    SELECT title, regexp_extract_all(lower(title), '[\p{L}\p{M}\p{N}]+') AS words
    FROM (SELECT DISTINCT title FROM stored_books WHERE title IS NOT NULL)
), collection AS (
    SELECT count(*) AS size, avg(len(words)) AS mean_length FROM titles
), postings AS (
    SELECT title, length, word, count(*) AS f, count(*) OVER (PARTITION BY word) AS n
    FROM (SELECT title, len(words) AS length, unnest(words) AS word FROM titles)
    GROUP BY title, length, word
), terms AS (
    SELECT DISTINCT phrase_id,
           unnest(regexp_extract_all(lower(phrase), '[\p{L}\p{M}\p{N}]+')) AS word
    FROM title_phrases
), scores AS (
    SELECT phrase_id, title,
           sum(ln(1 + (size - n + 0.5) / (n + 0.5)) * 2.2 * f
               / (f + 1.2 * (0.25 + 0.75 * length / mean_length))) AS score
    FROM terms JOIN postings USING (word), collection
    GROUP BY phrase_id, title
)
SELECT phrase_id,
       CAST(row_number() OVER (PARTITION BY phrase_id ORDER BY round(score, 9) DESC, title)
            AS INTEGER) AS place,
       title, score
FROM scores
QUALIFY place <= 10
