-- The catalog with its lists joined by commas.
-- uses: catalog_resources
SELECT * REPLACE (
    array_to_string(resources_features, ',') AS resources_features,
    array_to_string(resources_modes, ',') AS resources_modes,
    array_to_string(offer_ids, ',') AS offer_ids,
    array_to_string(offer_names, ',') AS offer_names,
    regexp_replace(covered_area, '^\[(.*)\]$', '\1') AS covered_area,
    regexp_replace(legal_owners, '^\[(.*)\]$', '\1') AS legal_owners)
FROM catalog_resources
