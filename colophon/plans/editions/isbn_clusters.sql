WITH RECURSIVE typed AS (
    SELECT record_id, unnest(list_concat(isbn_10, isbn_13)) AS isbn FROM dump_records
), listed AS (
    SELECT DISTINCT record_id, isbn_13 FROM ${sound_isbns}
), ties AS (
    SELECT record_id AS one, min(record_id) OVER (PARTITION BY isbn_13) AS other FROM listed
), links AS (
    SELECT one, other FROM ties UNION SELECT other, one FROM ties
), clusters (record_id, cluster_id) USING KEY (record_id) AS (
    SELECT DISTINCT record_id, record_id FROM listed
    UNION ALL
    SELECT other, min(changed.cluster_id)
    FROM clusters changed
    JOIN links ON one = changed.record_id
    JOIN recurring.clusters known ON known.record_id = other
    WHERE changed.cluster_id < known.cluster_id
    GROUP BY other
)
SELECT record_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM clusters
