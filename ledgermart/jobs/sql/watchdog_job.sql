-- One message per breached check, pool alert and listed token without a picture.
SELECT TIMESTAMP '2024-01-31' AS alert_time, *
FROM (
    SELECT 'lag' AS kind, name AS subject,
        format('{} {}: {} (limit: {})', chr(128343), name, measured, max_allowed) AS message
    FROM freshness_checks
    WHERE breached
    UNION ALL
    SELECT 'tvl', address, format(
        '{} {}: #{}_{} on {}, {} TON ({})', chr(10071) || chr(65039), type,
        coalesce(symbol_a, 'None'), coalesce(symbol_b, 'None'), coalesce(platform, 'None'),
        coalesce(tvl_ton::VARCHAR, 'None'), address
    )
    FROM tvl_change_alerts
    UNION ALL
    SELECT 'image', address, format(
        '{}Unable to fetch image for {} ({}): 404', chr(128219), coalesce(name, 'None'), address
    )
    FROM top_list_with_trends
    WHERE address NOT IN (SELECT address FROM jetton_image_cache WHERE kind <> 'missing')
)
