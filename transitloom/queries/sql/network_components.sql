-- Everything that each station reaches through legs and walks, in either direction.
-- uses: trip_legs, walks
WITH RECURSIVE links AS (
    SELECT dataset_id, station_id, other_dataset_id, other_station_id FROM walks
    UNION SELECT dataset_id, from_station, dataset_id, to_station FROM trip_legs
    UNION SELECT dataset_id, to_station, dataset_id, from_station FROM trip_legs
),
reach AS (
    SELECT dataset_id, station_id, dataset_id AS member_feed, station_id AS member FROM served_stations
    UNION
    SELECT reach.dataset_id, reach.station_id, other_dataset_id, other_station_id
    FROM reach JOIN links ON links.dataset_id = member_feed AND links.station_id = member
)
SELECT dataset_id, station_id, min(member_feed) AS component_dataset_id,
       first(member ORDER BY member_feed, member) AS component_station_id, count(*) AS n_stations
FROM reach
GROUP BY ALL
