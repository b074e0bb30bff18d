-- A message for every poll that lists an unknown pair. How `details` is formatted is left open.
SELECT fetch_time AS alert_time, 'pair' AS kind, pair_name AS subject,
    'New pair on cex_pairs: ' || pair_name AS message, entry::VARCHAR AS details,
    fetch_time > first_seen AS is_repeat
FROM pair_list_entries
JOIN unknown_pair_alerts USING (pair_name)
QUALIFY row_number() OVER (PARTITION BY fetch_time, pair_name ORDER BY response_id, position) = 1
