-- The distinct rows of the routes that have a trip of an active service.
-- uses: active_services
SELECT DISTINCT gtfs_routes.*
FROM gtfs_routes
JOIN gtfs_trips USING (dataset_id, route_id)
JOIN active_services USING (dataset_id, service_id)
