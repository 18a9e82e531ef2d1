-- Each resource's first listing on the last date that lists it.
-- uses: catalog_listings
SELECT resources_id, min(run_date) OVER resource AS first_seen, run_date AS last_seen,
       count(DISTINCT run_date) OVER resource AS n_dates, title, resources_title, resources_url, resources_updated
FROM catalog_listings
WHERE resources_id IS NOT NULL
WINDOW resource AS (PARTITION BY resources_id)
QUALIFY row_number() OVER (PARTITION BY resources_id ORDER BY run_date DESC, catalog_pos, resource_pos) = 1
