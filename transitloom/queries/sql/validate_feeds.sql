-- Each feed's missing mandatory files, else whether it lacks a mandatory column.
-- uses: feed_layouts
SELECT dataset_id,
       CASE WHEN absent != [] THEN 'missing ' || array_to_string(absent, ',')
            WHEN NOT list_has_all(layout, ['stops.stop_id', 'routes.route_id', 'trips.trip_id', 'trips.route_id',
                                           'stop_times.trip_id', 'stop_times.stop_id']) THEN 'invalid schema'
       END AS problem
FROM (
    SELECT *, [name FOR name IN ['stops', 'routes', 'trips', 'stop_times'] IF NOT list_contains(layout, name)] AS absent
    FROM feed_layouts
)
