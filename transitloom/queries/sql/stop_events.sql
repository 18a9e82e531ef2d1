-- Every combination of a call, an active trip, a row of its stop and a row of its route.
-- uses: distinct_calls, active_services, stop_stations, route_agencies
WITH trips AS (
    SELECT DISTINCT dataset_id, trip_id, route_id FROM gtfs_trips JOIN active_services USING (dataset_id, service_id)
)
SELECT distinct_calls.*, station_id, stop_name, stop_lat, stop_lon, route_agencies.* EXCLUDE (dataset_id)
FROM distinct_calls
JOIN trips USING (dataset_id, trip_id)
JOIN stop_stations USING (dataset_id, stop_id)
JOIN route_agencies USING (dataset_id, route_id)
