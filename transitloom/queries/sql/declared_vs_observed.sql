-- The catalog's stop counts and dates beside those of the feeds.
-- uses: catalog_resources, network_summary
WITH compared AS (
    SELECT catalog_pos, resource_pos, listing.resources_id, stops_count AS declared_stops,
           (SELECT count(DISTINCT stop_id) FROM gtfs_stops WHERE dataset_id = summary.resources_id) AS observed_stops,
           try_strptime(regexp_extract(date_min_observed, '^\s*(\d{8})\s*$', 1), '%Y%m%d')::DATE
               - try_cast(regexp_extract(start_date, '^\s*(\d{4}-\d\d-\d\d)\s*$', 1) AS DATE) AS start_gap_days,
           try_strptime(regexp_extract(date_max_observed, '^\s*(\d{8})\s*$', 1), '%Y%m%d')::DATE
               - try_cast(regexp_extract(end_date, '^\s*(\d{4}-\d\d-\d\d)\s*$', 1) AS DATE) AS end_gap_days
    FROM catalog_resources listing
    JOIN network_summary summary ON summary.resources_id = listing.resources_id::VARCHAR
)
SELECT *, coalesce(start_gap_days != 0 OR end_gap_days != 0 OR declared_stops != observed_stops, false) AS stale
FROM compared
