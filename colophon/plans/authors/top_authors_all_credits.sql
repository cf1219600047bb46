SELECT credit.author_id, count(*) AS book_count,
       count(*) FILTER (credit.author_id = book.author_id) AS lead_count
FROM ${credits} AS credit JOIN ${dated_records} AS book USING (record_id)
WHERE is_book
GROUP BY credit.author_id
QUALIFY dense_rank() OVER (ORDER BY count(*) DESC) <= 5
