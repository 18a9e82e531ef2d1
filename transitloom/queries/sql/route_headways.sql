-- The gaps between distinct departure times, per route, direction and station.
-- uses: numbered_calls
WITH departures AS (
    SELECT DISTINCT dataset_id, route_id, direction_id, station_id, departure_s
    FROM numbered_calls
    WHERE departure_s IS NOT NULL AND n < n_calls
),
gaps AS (
    SELECT *, lead(departure_s) OVER (PARTITION BY dataset_id, route_id, direction_id, station_id ORDER BY departure_s)
              - departure_s AS gap
    FROM departures
)
SELECT dataset_id, route_id, direction_id, station_id, count(*) AS n_departures, min(gap) AS min_gap_s,
       quantile_cont(gap, 0.5) AS median_gap_s, max(gap) AS max_gap_s, sum(gap ** 2) / (2 * sum(gap)) AS mean_wait_s
FROM gaps
GROUP BY ALL
HAVING count(*) > 1
