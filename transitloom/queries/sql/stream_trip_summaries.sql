-- Each trip's number of calls, and its first and last call.
-- uses: clean_stop_times
SELECT dataset_id, trip_id, count(*) AS n_calls,
       first(stop_id ORDER BY seq) AS first_stop_id, first(departure_s ORDER BY seq) AS departure_s,
       last(stop_id ORDER BY seq) AS last_stop_id, last(arrival_s ORDER BY seq) AS arrival_s
FROM clean_stop_times
GROUP BY ALL
