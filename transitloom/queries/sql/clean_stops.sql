-- The smallest row per stop, with its position checked.
WITH chosen AS (
    SELECT *, try_cast(stop_lat AS DOUBLE) AS lat, try_cast(stop_lon AS DOUBLE) AS lon,
           CASE WHEN nullif(trim(stop_lat, ' '), '') IS NULL OR nullif(trim(stop_lon, ' '), '') IS NULL THEN 'missing'
                WHEN NOT coalesce(isfinite(lat) AND isfinite(lon), false) THEN 'junk'
                WHEN lat NOT BETWEEN -90 AND 90 OR lon NOT BETWEEN -180 AND 180 THEN 'range'
                WHEN lat = 0 AND lon = 0 THEN 'zero' END AS position_fault
    FROM gtfs_stops
    WHERE stop_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY dataset_id, stop_id ORDER BY parent_station, stop_name, stop_lat, stop_lon) = 1
)
SELECT dataset_id, stop_id, coalesce(nullif(parent_station, ''), stop_id) AS station_id, stop_name,
       CASE WHEN position_fault IS NULL THEN lat END AS latitude,
       CASE WHEN position_fault IS NULL THEN lon END AS longitude, position_fault
FROM chosen
