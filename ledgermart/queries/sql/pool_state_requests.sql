-- The newest states, where their code is known, of the pools that are read through the executor.
SELECT platform, address, state_id, check_time, code, data
FROM (
    SELECT 'dex_alder' AS platform, address FROM jetton_master
    WHERE starts_with(name, 'LP Token for')
        AND admin_address IN (SELECT address FROM market_registry WHERE kind = 'lp_admin')
    UNION
    SELECT platform, address FROM market_registry
    WHERE kind = 'dex_pool' AND platform = 'dex_birch' AND type = 'in'
)
JOIN account_state USING (address)
QUALIFY last_tx_lt = max(last_tx_lt) OVER (PARTITION BY address) AND code IS NOT NULL
