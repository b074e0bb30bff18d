-- The accounts with the pools' check time cleared.
SELECT address, if(is_pool, NULL, checked) AS last_check_time,
    is_pool AND checked IS NOT NULL AS changed
FROM (
    SELECT address, timezone('UTC', last_check_time) AS checked,
        address IN (SELECT address FROM pool_state_requests) AS is_pool
    FROM chain_accounts
)
