-- Each run's listed resources, and whether their download took more than four hours or never came.
-- uses: catalog_listings
WITH listed AS (
    SELECT run_date, resources_id, min(fetched_at) AS listed_at
    FROM catalog_listings
    WHERE resources_id IS NOT NULL
    GROUP BY ALL
)
SELECT listed.*, fetched_at AS downloaded_at, coalesce(fetched_at > listed_at + INTERVAL 4 HOUR, true) AS overdue
FROM listed
LEFT JOIN (SELECT DISTINCT dataset_id, run_date, fetched_at FROM feed_archives) downloads
  ON downloads.run_date = listed.run_date AND dataset_id = resources_id::VARCHAR
