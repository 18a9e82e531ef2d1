-- The stop times of valid feeds, with global ids and the run date.
-- uses: validate_feeds
SELECT dataset_id || '_' || trip_id AS trip_id, arrival_time, departure_time, dataset_id || '_' || stop_id AS stop_id,
       stop_sequence, pickup_type, drop_off_type, dataset_id, '2026-10-26' AS date_extraction
FROM gtfs_stop_times JOIN validate_feeds USING (dataset_id)
WHERE problem IS NULL
