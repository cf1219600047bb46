SELECT count(*) FILTER (name <> '') AS with_name,
       count(*) FILTER (name <> '' AND title <> '') AS with_name_and_title,
       count(*) FILTER (personal_name <> '' AND title <> '') AS with_personal_name_and_title
FROM dump_records
