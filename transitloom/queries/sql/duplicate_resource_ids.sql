-- Portal identifiers with more than one listing.
-- uses: catalog_resources
SELECT resources_datagouv_id, count(*) AS n_listings, list_sort(list_distinct(list(resources_id))) AS resources_ids
FROM catalog_resources
GROUP BY resources_datagouv_id
HAVING count(*) > 1
