-- Download totals in one-hour windows that start every 15 minutes.
SELECT to_timestamp((epoch_us(fetched_at) // 900000000 - quarters_ago) * 900) AS window_start,
       count(*) AS n_downloads,
       sum(length(hex(content)) // 2)::BIGINT AS n_bytes,
       count(*) FILTER (NOT starts_with(hex(content), hex('PK'))) AS n_not_zip
FROM (SELECT DISTINCT * FROM feed_archives), range(4) AS windows(quarters_ago)
GROUP BY ALL
