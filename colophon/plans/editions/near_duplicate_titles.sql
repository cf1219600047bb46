-- DuckDB's edit distance counts bytes, so it only narrows the pairs down. A pair is one typo apart
-- if it agrees again after the first character at which it differs.
WITH titles AS (
    SELECT DISTINCT author_id, lower(title) AS title
    FROM stored_books WHERE length(lower(title)) >= 10
), close AS (
    SELECT author_id, a.title AS title_a, b.title AS title_b,
           list_position([a.title[i] = b.title[i] FOR i IN range(1, length(a.title) + 2)], false)
               AS split
    FROM titles a JOIN titles b USING (author_id)
    WHERE a.title < b.title
      AND CASE WHEN abs(length(a.title) - length(b.title)) <= 1
               THEN levenshtein(a.title, b.title) <= 4 END
)
SELECT author_id, title_a, title_b
FROM close
WHERE title_a[split + 1:] = title_b[split + 1:]
   OR title_a[split:] = title_b[split + 1:]
   OR title_a[split + 1:] = title_b[split:]
