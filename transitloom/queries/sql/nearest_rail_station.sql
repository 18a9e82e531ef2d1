-- Each located station's nearest among all stations with trains.
-- uses: served_stations
WITH located AS (SELECT * FROM served_stations WHERE latitude IS NOT NULL),
distances AS (
    SELECT a.dataset_id, a.station_id, b.dataset_id AS rail_dataset_id, b.station_id AS rail_station_id,
           2 * 6371000 * asin(sqrt(
               sin(radians(b.latitude - a.latitude) / 2) ** 2 + cos(radians(a.latitude)) * cos(radians(b.latitude))
               * sin(radians(b.longitude - a.longitude) / 2) ** 2)) AS metres
    FROM located a LEFT JOIN located b ON list_contains(b.modes, 'train')
    QUALIFY coalesce(metres <= min(metres) OVER (PARTITION BY a.dataset_id, a.station_id) + 1e-6, true)
)
SELECT * FROM distances
QUALIFY row_number() OVER (PARTITION BY dataset_id, station_id ORDER BY rail_dataset_id, rail_station_id) = 1
