-- The distinct stop times, whose null pickup and drop-off types are filled only afterwards.
SELECT dataset_id, trip_id, stop_id, stop_sequence, arrival_time,
       try_cast(regexp_extract(arrival_time, '^\s*([+-]?\d+)\s*(:|$)', 1) AS INTEGER) AS arrival_hour,
       coalesce(pickup_type, '0') AS pickup_type, coalesce(drop_off_type, '0') AS drop_off_type
FROM (
    SELECT DISTINCT dataset_id, trip_id, stop_id, stop_sequence, arrival_time, pickup_type, drop_off_type
    FROM gtfs_stop_times
)
