-- Each trip of an active service once, with its route's mode.
-- uses: active_services, route_modes
SELECT dataset_id, trip_id, route_id, direction_id, coalesce(mode, 'non renseigné') AS mode
FROM gtfs_trips
JOIN active_services USING (dataset_id, service_id)
LEFT JOIN route_modes USING (dataset_id, route_id)
WHERE trip_id IS NOT NULL AND route_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY dataset_id, trip_id ORDER BY route_id, direction_id, route_modes.mode) = 1
