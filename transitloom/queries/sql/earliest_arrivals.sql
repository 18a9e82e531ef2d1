-- The first of all the times at which each station can be reached from its feed's busiest one.
-- uses: served_stations
WITH RECURSIVE origins AS (
    SELECT dataset_id, first(station_id ORDER BY n_calls DESC, station_id) AS origin_id
    FROM served_stations
    GROUP BY ALL
),
hops AS (
    SELECT dataset_id, station_id, departure_s,
           lead(station_id) OVER trip AS next_station, lead(arrival_s) OVER trip AS next_arrival
    FROM day_timetable
    WHERE arrival_s IS NOT NULL
    WINDOW trip AS (PARTITION BY dataset_id, trip_id ORDER BY seq)
),
visits AS (
    SELECT dataset_id, origin_id AS station_id, 25200 AS time FROM origins
    UNION
    SELECT dataset_id, next_station, next_arrival
    FROM visits JOIN hops USING (dataset_id, station_id)
    WHERE time <= departure_s AND departure_s <= next_arrival
)
SELECT dataset_id, station_id, origin_id, min(time) AS arrival_s
FROM served_stations JOIN origins USING (dataset_id) LEFT JOIN visits USING (dataset_id, station_id)
GROUP BY ALL
