-- One row per available GTFS resource in each catalog entry of any date.
WITH entries AS MATERIALIZED (SELECT DISTINCT * FROM catalog_entries WHERE json_valid(doc)),
listed AS (
    SELECT *, unnest(json_extract(doc, '$.resources[*]')) AS resource,
           generate_subscripts(json_extract(doc, '$.resources[*]'), 1) - 1 AS position
    FROM entries
)
SELECT catalog_pos, position::INTEGER AS resource_pos,
       doc ->> 'id' AS id, doc ->> 'datagouv_id' AS datagouv_id, doc ->> 'title' AS title,
       doc ->> 'slug' AS slug, doc ->> 'page_url' AS page_url, doc ->> '$.publisher.name' AS publisher_name,
       (resource ->> 'id')::BIGINT AS resources_id,
       resource ->> 'datagouv_id' AS resources_datagouv_id,
       resource ->> 'title' AS resources_title,
       resource ->> 'type' AS resources_type,
       resource ->> 'updated' AS resources_updated,
       resource ->> 'url' AS resources_url,
       resource ->> 'original_url' AS resources_original_url,
       resource ->> 'page_url' AS resources_page_url,
       resource ->> 'community_resource_publisher' AS resources_community_resource_publisher,
       (resource -> 'features')::VARCHAR[] AS resources_features,
       (resource -> 'modes')::VARCHAR[] AS resources_modes,
       resource ->> '$.metadata.start_date' AS start_date,
       resource ->> '$.metadata.end_date' AS end_date,
       (resource ->> '$.metadata.stops_count')::BIGINT AS stops_count,
       doc ->> '$.covered_area[0].type' AS categorie_geo,
       coalesce(doc ->> 'covered_area', '[]') AS covered_area,
       list_contains(doc ->> '$.sub_types[*]', 'school') AS is_scolaire,
       list_contains(doc ->> '$.sub_types[*]', 'seasonal') AS is_saisonnier,
       list_contains(doc ->> '$.tags[*]', 'agrégat_region') AS is_agregat,
       list_filter((doc ->> '$.offers[*].identifiant_offre')::BIGINT[], lambda x: x IS NOT NULL) AS offer_ids,
       [regexp_replace(x, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')
        FOR x IN (doc ->> '$.offers[*].nom_commercial') IF x != ''] AS offer_names,
       doc ->> 'legal_owners' AS legal_owners, doc ->> 'created_at' AS created_at, doc ->> 'updated' AS updated,
       run_date::VARCHAR AS resources_extract_date, run_date, fetched_at
FROM listed
WHERE regexp_full_match(upper(resource ->> 'format'), '[\s\pZ]*GTFS[\s\pZ]*')
  AND (NOT json_exists(resource, '$.is_available') OR (resource ->> 'is_available') = 'true')
