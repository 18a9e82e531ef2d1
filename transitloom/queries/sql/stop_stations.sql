-- Each distinct stop row with each distinct row of its station.
-- uses: feed_layouts
WITH stops AS (
    SELECT DISTINCT *, coalesce(nullif(parent_station, ''), stop_id) AS station_id
    FROM gtfs_stops
    WHERE stop_id IS NOT NULL
)
SELECT stop.dataset_id, stop.stop_id,
       CASE WHEN list_contains(layout, 'stops.location_type') AND stop.location_type IS DISTINCT FROM ''
            THEN stop.location_type ELSE '0' END AS location_type,
       stop.station_id, station.stop_name, station.stop_lat, station.stop_lon
FROM stops stop
LEFT JOIN feed_layouts USING (dataset_id)
LEFT JOIN stops station ON station.dataset_id = stop.dataset_id AND station.stop_id = stop.station_id
