-- For each listed resource, the first of its URLs that a stored download answers.
-- uses: catalog_resources
WITH answers AS (
    SELECT url, arg_min(content, dataset_id) AS content
    FROM feed_archives
    WHERE run_date = DATE '2026-10-26'
    GROUP BY url
),
tries AS (
    SELECT resources_id, slug, catalog_pos, resource_pos,
           unnest([resources_url, resources_original_url]) AS url, unnest([1, 2]) AS choice
    FROM catalog_resources
    WHERE resources_id IS NOT NULL
),
fetched AS (
    SELECT resources_id, first(slug ORDER BY catalog_pos, resource_pos) AS slug,
           first(content ORDER BY catalog_pos, resource_pos, choice) FILTER (content IS NOT NULL) AS content
    FROM tries LEFT JOIN answers USING (url)
    GROUP BY resources_id
)
SELECT resources_id, slug, CASE WHEN content IS NOT NULL THEN resources_id || '/gtfs.zip' END AS destfile,
       content IS NOT NULL AS downloaded, octet_length(content) AS n_bytes, sha256(content) AS sha256
FROM fetched
