-- The token of every wallet whose last parsed state names one.
SELECT address AS wallet, jetton_master
FROM jetton_wallets
QUALIFY state_id = max(state_id) OVER (PARTITION BY address) AND jetton_master IS NOT NULL
