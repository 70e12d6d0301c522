SELECT datasource_type, count(*) AS source_count, count(DISTINCT dataset_id) AS dataset_count,
       rank() OVER (ORDER BY count(*) DESC)::INT AS frequency_rank
FROM normalized_datasources
WHERE has_datasource AND datasource_type IS NOT NULL
GROUP BY datasource_type
