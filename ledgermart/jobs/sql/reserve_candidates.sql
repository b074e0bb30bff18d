-- All distinct reserves, from the newest readings and from the chain.
WITH newest AS (
    SELECT * FROM pool_readings_append
    QUALIFY last_update_time = max(last_update_time) OVER (PARTITION BY platform, address)
)
SELECT *
FROM (
    SELECT address, platform, 'get' AS type,
        if(platform = 'dex_alder', a.jetton_master, jetton_a) AS jetton_a,
        if(platform = 'dex_alder', b.jetton_master, jetton_b) AS jetton_b, balance_a, balance_b
    FROM newest n
    LEFT JOIN wallet_tokens a ON a.wallet = n.jetton_a
    LEFT JOIN wallet_tokens b ON b.wallet = n.jetton_b
    UNION
    SELECT p.*, a.balance, if(p.type = 'ton2token', coins.balance_ton, b.balance)
    FROM pool_token_pairs p
    LEFT JOIN jetton_balances a ON a.owner = p.address AND a.jetton_master = p.jetton_a
    LEFT JOIN jetton_balances b ON b.owner = p.address AND b.jetton_master = p.jetton_b
    LEFT JOIN pool_ton_balances coins ON coins.address = p.address
)
WHERE jetton_a IS NOT NULL AND jetton_b IS NOT NULL AND balance_a > 0 AND balance_b > 0
