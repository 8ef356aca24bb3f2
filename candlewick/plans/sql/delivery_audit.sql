-- Every due time between a report's first and last message is listed and matched with its writes.
WITH schedule(report, every, shift) AS (VALUES ('volume_spikes', 180000, 5000), ('top_volume_24h', 3600000, -1000)),
sent AS (
  SELECT report, as_of_ms, count(*) AS writes, arg_min_null(text, message_id) AS first, arg_max_null(text, message_id) AS last
  FROM outbox_log JOIN schedule USING (report) WHERE (as_of_ms - shift) % every = 0 GROUP BY report, as_of_ms),
due AS (
  SELECT report, unnest(generate_series(lo, hi, every)) AS as_of_ms
  FROM (SELECT report, min(as_of_ms) AS lo, max(as_of_ms) AS hi FROM sent GROUP BY report) JOIN schedule USING (report))
SELECT report, CAST(make_timestamp((as_of_ms // 86400000) * 86400000000) AS DATE) AS day, count(*) AS n_due,
       CAST(count(*) FILTER (WHERE writes IS NULL) AS BIGINT) AS n_missing,
       CAST(count(*) FILTER (WHERE writes > 1) AS BIGINT) AS n_resent,
       CAST(count(*) FILTER (WHERE first IS DISTINCT FROM last) AS BIGINT) AS n_changed,
       CAST(count(*) FILTER (WHERE writes > 0 AND last IS NULL) AS BIGINT) AS n_lost
FROM due LEFT JOIN sent USING (report, as_of_ms) GROUP BY report, as_of_ms // 86400000
