-- Whether all or only some of a route's events have drop-off on demand.
-- uses: stop_events
SELECT dataset_id, route_id, bool_and(drop_off_type = '2') AS ligne_ad,
       count(DISTINCT drop_off_type = '2') = 2 AS ligne_ad_partiel
FROM stop_events
GROUP BY ALL
