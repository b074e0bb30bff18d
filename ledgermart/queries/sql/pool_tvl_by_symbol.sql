-- Pool values with the current symbols of their tokens.
SELECT pool.address, platform, if(jetton_a = 'TON', 'TON', a.symbol) AS symbol_a,
    if(jetton_b = 'TON', 'TON', b.symbol) AS symbol_b, tvl_ton
FROM tvl_job pool
LEFT JOIN current_tokens a ON a.address = jetton_a
LEFT JOIN current_tokens b ON b.address = jetton_b
