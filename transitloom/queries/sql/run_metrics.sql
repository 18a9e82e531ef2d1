-- A run's control totals.
-- uses: feed_status, national_station_routes, match_aggregates
SELECT 'feeds' AS metric, count(*) AS value FROM feed_status
UNION ALL SELECT 'status:' || result, count(*) FROM feed_status GROUP BY result
UNION ALL SELECT 'station_rows', count(*) FROM station_routes
UNION ALL SELECT 'compiled_rows', count(*) FROM national_station_routes
UNION ALL SELECT 'resources', count(*) FROM catalog_resources
UNION ALL SELECT 'not_downloaded', count(*)
          FROM catalog_resources ANTI JOIN feed_files ON dataset_id = resources_id::VARCHAR
UNION ALL SELECT 'matched_aggregates', count(agregat_resources_id) FROM match_aggregates
