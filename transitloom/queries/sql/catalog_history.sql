-- One row per stretch of consecutive snapshots in which a resource is listed unchanged.
-- uses: catalog_listings
WITH snapshots AS (
    SELECT run_date, row_number() OVER (ORDER BY run_date) AS n, lead(run_date) OVER (ORDER BY run_date) AS next_date
    FROM (SELECT DISTINCT run_date FROM catalog_entries)
),
listed AS (
    SELECT resources_id, run_date,
           struct_pack(resources_title, resources_url, resources_updated, end_date, stops_count) AS tracked
    FROM catalog_listings
    WHERE resources_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY resources_id, run_date ORDER BY catalog_pos, resource_pos) = 1
),
stretches AS (
    SELECT *, n - row_number() OVER (PARTITION BY resources_id, tracked ORDER BY n) AS stretch
    FROM listed JOIN snapshots USING (run_date)
),
versions AS (
    SELECT resources_id, tracked, min(run_date) AS valid_from, last(next_date ORDER BY n) AS valid_to
    FROM stretches
    GROUP BY resources_id, tracked, stretch
)
SELECT resources_id, (row_number() OVER (PARTITION BY resources_id ORDER BY valid_from))::INTEGER AS version,
       valid_from, valid_to, tracked.*
FROM versions
