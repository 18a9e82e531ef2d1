-- For each listing its aggregate if that is usable, else itself if usable, else nothing.
-- uses: match_aggregates, feed_status
WITH usable AS (SELECT dataset_id FROM feed_status WHERE result = 'success')
SELECT catalog_pos, resource_pos, resources_id,
       CASE WHEN agregat_resources_id::VARCHAR IN (FROM usable) THEN 'aggregate'
            WHEN resources_id::VARCHAR IN (FROM usable) THEN 'own'
            ELSE 'none' END AS choice,
       CASE WHEN agregat_resources_id::VARCHAR IN (FROM usable) THEN agregat_resources_id
            WHEN resources_id::VARCHAR IN (FROM usable) THEN resources_id END AS source_resources_id
FROM match_aggregates
