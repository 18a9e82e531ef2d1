-- The lines at stations that each two feeds have in common.
-- uses: station_routes
WITH elements AS (
    SELECT DISTINCT dataset_id, stop_name_red, route_short_name, route_type,
           round_even(latitude * 1000, 0) AS lat, round_even(longitude * 1000, 0) AS lon
    FROM station_routes
),
footprints AS (SELECT *, count(*) OVER (PARTITION BY dataset_id) AS size FROM elements WHERE COLUMNS(*) IS NOT NULL)
SELECT a.dataset_id, b.dataset_id AS other_dataset_id, a.size AS n_own, b.size AS n_other, count(*) AS n_shared,
       count(*) / a.size AS containment
FROM footprints a JOIN footprints b USING (stop_name_red, route_short_name, route_type, lat, lon)
WHERE a.dataset_id != b.dataset_id
GROUP BY a.dataset_id, b.dataset_id, a.size, b.size
