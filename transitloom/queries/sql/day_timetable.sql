-- The clean calls of running trips at known stops.
-- uses: clean_stop_times, running_trips, clean_stops
SELECT call.dataset_id, trip_id, seq, route_id, direction_id, mode, call.stop_id, stop.station_id,
       station.stop_name AS station_name, station.latitude, station.longitude, arrival_s, departure_s
FROM clean_stop_times AS call
JOIN running_trips USING (dataset_id, trip_id)
JOIN clean_stops stop USING (dataset_id, stop_id)
LEFT JOIN clean_stops station ON station.dataset_id = stop.dataset_id AND station.stop_id = stop.station_id
