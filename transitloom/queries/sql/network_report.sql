-- Each listing with its feed's summary, aggregate and status, given a catalog that isn't empty.
-- uses: catalog_csv_export, match_aggregates, network_summary, feed_status
SELECT datagouv_id AS dataset_id, listing.resources_id AS resource_transport_id,
       resources_datagouv_id AS resource_datagouv_id, title AS dataset_title, resources_title AS resource_title,
       page_url, resources_url AS resource_url, resources_original_url AS resource_original_url,
       resources_page_url AS resource_page_url, publisher_name,
       resources_community_resource_publisher AS resource_community_resource_publisher,
       resources_features AS resource_features, resources_modes AS resource_modes, stops_count, categorie_geo,
       covered_area, is_scolaire, is_saisonnier, is_agregat, offer_ids, offer_names, legal_owners, created_at,
       updated, resources_extract_date AS resource_extract_date,
       regexp_replace(agency_name, '[\s\pZ]+$', '') AS agency_name,
       strftime(try_strptime(regexp_extract(date_min_observed, '^\s*(\d{8})\s*$', 1), '%Y%m%d'), '%d/%m/%Y')
           AS start_date,
       strftime(try_strptime(regexp_extract(date_max_observed, '^\s*(\d{8})\s*$', 1), '%Y%m%d'), '%d/%m/%Y')
           AS end_date,
       agregat_resources_id, coalesce(result, 'not downloaded') AS extraction_status,
       NOT hors_periode AS service_dates_valid
FROM catalog_csv_export listing
JOIN match_aggregates USING (catalog_pos, resource_pos)
LEFT JOIN network_summary summary ON summary.resources_id = listing.resources_id::VARCHAR
LEFT JOIN feed_status status ON status.dataset_id = listing.resources_id::VARCHAR
