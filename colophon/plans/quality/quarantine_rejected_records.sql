SELECT record_id, drop_id,
       concat_ws(',', if(title_ok, NULL, 'title'), if(authors_ok, NULL, 'authors'),
                 if(date_ok, NULL, 'publish_date'), if(pages_ok, NULL, 'pages'),
                 if(year_ok, NULL, 'year')) AS reasons
FROM ${dated_records}
WHERE NOT is_book
