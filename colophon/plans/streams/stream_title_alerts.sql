SELECT record_id, phrase_id, title
FROM ${dated_records} JOIN title_phrases ON phrase <> '' AND contains(lower(title), lower(phrase))
WHERE is_book
