-- Ids that point to no row of their feed, per relation.
WITH uses AS (
    SELECT dataset_id, 'stop_times.trip_id' AS relation, 'trip' AS kind, trip_id AS id FROM gtfs_stop_times
    UNION ALL SELECT dataset_id, 'stop_times.stop_id', 'stop', stop_id FROM gtfs_stop_times
    UNION ALL SELECT dataset_id, 'stops.parent_station', 'stop', parent_station FROM gtfs_stops
    UNION ALL SELECT dataset_id, 'trips.route_id', 'route', route_id FROM gtfs_trips
    UNION ALL SELECT dataset_id, 'trips.service_id', 'service', service_id FROM gtfs_trips
    UNION ALL SELECT dataset_id, 'routes.agency_id', 'agency', agency_id FROM gtfs_routes
),
targets AS (
    SELECT dataset_id, 'trip' AS kind, trip_id AS id FROM gtfs_trips
    UNION SELECT dataset_id, 'stop', stop_id FROM gtfs_stops
    UNION SELECT dataset_id, 'route', route_id FROM gtfs_routes
    UNION SELECT dataset_id, 'service', service_id FROM gtfs_calendar
    UNION SELECT dataset_id, 'service', service_id FROM gtfs_calendar_dates
    UNION SELECT dataset_id, 'agency', agency_id FROM gtfs_agency
)
SELECT dataset_id, relation, count(*) AS n_refs, count(*) FILTER (targets.id IS NULL) AS n_orphans,
       count(DISTINCT uses.id) FILTER (targets.id IS NULL) AS n_orphan_ids,
       min(uses.id) FILTER (targets.id IS NULL) AS first_orphan
FROM uses LEFT JOIN targets USING (dataset_id, kind, id)
WHERE uses.id != ''
GROUP BY ALL
