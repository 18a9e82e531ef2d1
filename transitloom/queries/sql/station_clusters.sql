-- Everything that each station reaches through nearby stations of the same reduced name.
-- uses: named_walks
WITH RECURSIVE reach AS (
    SELECT dataset_id, station_id, dataset_id AS member_feed, station_id AS member FROM served_stations
    UNION
    SELECT reach.dataset_id, reach.station_id, other_dataset_id, other_station_id
    FROM reach JOIN named_walks walk ON walk.dataset_id = member_feed AND walk.station_id = member
    WHERE name = other_name
)
SELECT dataset_id, station_id, min(member_feed) AS cluster_dataset_id,
       first(member ORDER BY member_feed, member) AS cluster_station_id,
       count(*) AS n_stations, count(DISTINCT member_feed) AS n_feeds
FROM reach
GROUP BY ALL
