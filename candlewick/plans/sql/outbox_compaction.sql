-- The write with the greatest message_id of each report and report time.
SELECT * FROM outbox_log
QUALIFY row_number() OVER (PARTITION BY report, as_of_ms ORDER BY message_id DESC) = 1
