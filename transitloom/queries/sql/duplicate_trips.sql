-- Trips that share their mode, length, end times, end names and starting area with another.
-- uses: numbered_calls, reduce_stop_names
WITH named AS (SELECT * FROM numbered_calls JOIN reduce_stop_names ON stop_name = station_name),
signed AS (
    SELECT dataset_id, trip_id,
           (a.mode, a.n_calls, a.departure_s, b.arrival_s, a.stop_name_red, b.stop_name_red,
            floor(a.latitude * 10), floor(a.longitude * 10)) AS signature
    FROM named a JOIN named b USING (dataset_id, trip_id)
    WHERE a.n = 1 AND b.n = b.n_calls AND b.n > 1
      AND a.departure_s IS NOT NULL AND b.arrival_s IS NOT NULL AND a.latitude IS NOT NULL
)
SELECT dataset_id, trip_id,
       first(dataset_id) OVER copies AS kept_dataset_id, first(trip_id) OVER copies AS kept_trip_id,
       count(*) OVER (PARTITION BY signature) AS n_copies
FROM signed
WINDOW copies AS (PARTITION BY signature ORDER BY dataset_id, trip_id)
QUALIFY n_copies > 1
