-- The tokens traded on chain, ranked by their volume there and on the exchanges.
SELECT *, dex_volume_ton + cex_volume_ton AS market_volume_ton,
    rank() OVER (ORDER BY dex_volume_ton + cex_volume_ton DESC) AS market_volume_rank
FROM (
    SELECT token, round(sum(coalesce(amount_ton, 0)) / 1e9)::DECIMAL(38, 0) AS dex_volume_ton, (
        SELECT coalesce(sum(market_volume_ton_24), 0) FROM cex_latest_quotes WHERE address = token
    ) AS cex_volume_ton
    FROM trades_in_ton_24h
    GROUP BY token
)
