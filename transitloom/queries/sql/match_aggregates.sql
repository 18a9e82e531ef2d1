-- The first aggregate that shares an offer with each listing and covers as large a territory.
-- uses: catalog_resources
WITH ranked AS (
    SELECT *, coalesce(list_position(['commune', 'epci', 'departement', 'region', 'pays'], categorie_geo), 99) AS size
    FROM catalog_resources
)
SELECT own.catalog_pos, own.resource_pos, own.resources_id,
       first(whole.resources_id ORDER BY whole.catalog_pos, whole.resource_pos) AS agregat_resources_id
FROM ranked own
LEFT JOIN ranked whole
  ON whole.is_agregat AND NOT own.is_agregat AND whole.size >= own.size
 AND list_has_any(own.offer_ids, whole.offer_ids)
GROUP BY ALL
