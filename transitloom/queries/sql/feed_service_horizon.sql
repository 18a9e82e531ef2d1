-- Each feed's last, idle and busiest dates, seen from 2026-10-26.
-- uses: daily_supply
SELECT dataset_id, max(service_date) AS last_date, (max(service_date) - DATE '2026-10-26')::INTEGER AS days_left,
       (28 - count(*) FILTER (service_date - DATE '2026-10-26' BETWEEN 0 AND 27))::INTEGER AS idle_days,
       first(service_date ORDER BY n_trips DESC, service_date) AS busiest_date,
       coalesce(max(n_trips) FILTER (service_date = DATE '2026-10-26'), 0) / max(n_trips) AS run_date_share
FROM (SELECT DISTINCT dataset_id FROM feed_files) LEFT JOIN daily_supply USING (dataset_id)
GROUP BY dataset_id
