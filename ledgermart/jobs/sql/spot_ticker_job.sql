-- Dollar tickers times the dollar token's last published price.
SELECT fetch_time AS check_time, r.pair_name, r.address, r.symbol, dollars * rate AS price,
    round_even(dollar_volume * rate, 0)::DECIMAL(38, 0) AS market_volume_ton_24
FROM (
    SELECT *, (
        SELECT b.price FROM earlier_builds b
        WHERE b.mart = 'top_jettons' AND timezone('UTC', b.build_time) <= fetch_time
            AND b.address IN (SELECT address FROM market_registry WHERE kind = 'usd_token')
        ORDER BY b.build_time DESC, b.row_id DESC
        LIMIT 1
    ) AS rate
    FROM dollar_tickers
    WHERE source = 'cex_spot'
)
JOIN listed_pairs r ON r.platform = source AND r.pair_name = request
WHERE rate IS NOT NULL
