-- Dollar tickers divided by the coin's own quote in the same poll.
SELECT fetch_time AS check_time, r.pair_name, r.address, r.symbol,
    t.dollars / coin.dollars AS price,
    round_even(t.dollar_volume / coin.dollars, 0)::DECIMAL(38, 0) AS market_volume_ton_24
FROM dollar_tickers t
JOIN dollar_tickers coin USING (source, fetch_time)
JOIN listed_pairs r ON r.platform = source AND r.pair_name = t.request
WHERE source = 'cex_cross' AND coin.request = 'TONUSDT' AND coin.dollars <> 0
