-- Nearby stations in both directions, where both have a reduced name.
-- uses: walks, reduce_stop_names
WITH names AS (
    SELECT dataset_id, station_id, stop_name_red AS name
    FROM served_stations JOIN reduce_stop_names ON stop_name = station_name
    WHERE stop_name_red != ''
)
SELECT *
FROM walks
JOIN names USING (dataset_id, station_id)
JOIN names AS other(other_dataset_id, other_station_id, other_name) USING (other_dataset_id, other_station_id)
