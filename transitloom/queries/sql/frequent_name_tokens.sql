-- The words that make up at least 0.5% of all words in stop names.
-- uses: clean_stops, reduce_stop_names
SELECT token, count(*) AS approx_count, (sum(count(*)) OVER ())::BIGINT AS n_tokens
FROM (SELECT unnest(string_split(slug, ' ')) AS token FROM clean_stops JOIN reduce_stop_names USING (stop_name))
WHERE token != ''
GROUP BY token
QUALIFY approx_count >= 0.005 * n_tokens
