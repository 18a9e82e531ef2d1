-- Routes of different feeds whose sets of at least four station names have a Jaccard index of 0.6 or more.
-- uses: day_timetable, reduce_stop_names
WITH names AS (
    SELECT *, count(*) OVER (PARTITION BY dataset_id, route_id) AS size
    FROM (
        SELECT DISTINCT dataset_id, route_id, stop_name_red
        FROM day_timetable JOIN reduce_stop_names ON stop_name = station_name
        WHERE stop_name_red != ''
    )
    QUALIFY size >= 4
)
SELECT a.dataset_id, a.route_id, b.dataset_id AS other_dataset_id, b.route_id AS other_route_id,
       count(*) AS n_shared, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM names a JOIN names b ON a.stop_name_red = b.stop_name_red AND a.dataset_id < b.dataset_id
GROUP BY a.dataset_id, a.route_id, b.dataset_id, b.route_id, a.size, b.size
HAVING jaccard >= 0.6
