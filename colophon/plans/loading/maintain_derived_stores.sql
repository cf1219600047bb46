SELECT 'first_drops' AS store, record_key AS label, min(drop_id) AS amount
FROM dump_records WHERE record_key IS NOT NULL GROUP BY record_key
UNION ALL
SELECT 'history', record_key, count(*) FROM ${version_starts} GROUP BY record_key
UNION ALL
SELECT 'summaries', CAST(drop_id AS VARCHAR), count(*) FROM dump_records GROUP BY drop_id
UNION ALL
SELECT 'totals', author_id, count(*) FROM ${dated_records} GROUP BY author_id
