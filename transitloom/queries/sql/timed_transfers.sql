-- Arrivals whose next departure of another route comes 2 to 20 minutes later.
-- uses: numbered_calls
WITH arrivals AS (
    SELECT *, count(*) OVER (PARTITION BY dataset_id, station_id, route_id) AS n_arrivals
    FROM numbered_calls
    WHERE arrival_s IS NOT NULL AND n > 1
),
waits AS (
    SELECT dataset_id, station_id, a.route_id AS from_route_id, d.route_id AS to_route_id, n_arrivals, a.trip_id, a.seq,
           min(d.departure_s - a.arrival_s) AS wait
    FROM arrivals a JOIN numbered_calls d USING (dataset_id, station_id)
    WHERE d.n < d.n_calls AND d.route_id != a.route_id AND d.departure_s >= a.arrival_s + 120
    GROUP BY ALL
)
SELECT dataset_id, station_id, from_route_id, to_route_id, n_arrivals, count(*) AS n_connected, avg(wait) AS mean_wait_s
FROM waits
WHERE wait <= 1200
GROUP BY ALL
