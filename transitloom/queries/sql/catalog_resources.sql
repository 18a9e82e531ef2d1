-- One row per available GTFS resource in the catalog of 2026-10-26.
-- uses: catalog_listings
SELECT * EXCLUDE (run_date, fetched_at) FROM catalog_listings WHERE run_date = DATE '2026-10-26'
