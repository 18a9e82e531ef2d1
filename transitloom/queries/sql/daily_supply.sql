-- Each feed's distinct trips, routes and calls per operating date.
-- uses: service_days, clean_stop_times
WITH operating AS (
    SELECT dataset_id, service_date, trip_id, route_id,
           row_number() OVER (PARTITION BY dataset_id, service_date, trip_id) AS copy
    FROM gtfs_trips JOIN service_days USING (dataset_id, service_id)
    WHERE trip_id IS NOT NULL
),
calls AS (SELECT dataset_id, trip_id, count(*) AS n FROM clean_stop_times GROUP BY ALL)
SELECT dataset_id, service_date, count(DISTINCT trip_id) AS n_trips, count(DISTINCT route_id) AS n_routes,
       coalesce(sum(n) FILTER (copy = 1), 0)::BIGINT AS n_calls
FROM operating LEFT JOIN calls USING (dataset_id, trip_id)
GROUP BY ALL
