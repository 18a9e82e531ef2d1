-- What each feed has, as a list of entries such as 'stops' and 'stops.stop_id'.
SELECT dataset_id,
       flatten(list(CASE WHEN column_names IS NULL THEN []
                         ELSE [table_name] || [table_name || '.' || name FOR name IN column_names] END)) AS layout
FROM feed_files
GROUP BY dataset_id
