SELECT publish_date, publish_year, count(*) AS record_count FROM ${dated_records} GROUP BY ALL
