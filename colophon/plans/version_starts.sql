-- The current record of a key at each `moment`, a drop, that changes its content.
WITH moments AS (
    SELECT DISTINCT record_key, drop_id AS moment FROM dump_records WHERE record_key IS NOT NULL
), standing AS (
    SELECT *, to_json([
               to_json(title), to_json(genres), to_json(authors), to_json(copyright_date),
               to_json(languages), to_json(latest_revision), to_json(url), to_json(number_of_pages),
               to_json(publish_date), to_json(publish_country), to_json(series),
               to_json(publishers), to_json(isbn_10), to_json(isbn_13), to_json(name),
               to_json(personal_name)
           ])::VARCHAR AS content
    FROM moments JOIN dump_records USING (record_key)
    WHERE drop_id <= moment
    QUALIFY row_number() OVER (
        PARTITION BY record_key, moment ORDER BY latest_revision DESC NULLS LAST, record_id DESC
    ) = 1
)
SELECT * FROM standing
QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY record_key ORDER BY moment)
