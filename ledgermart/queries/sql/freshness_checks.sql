-- The age of seven feeds and the length of two queues, against their limits.
WITH feeds (name, newest, max_allowed) AS (
    SELECT 'cex_pairs lag', epoch_us(max(check_time)), 400 FROM pairs_ticker_job
    UNION ALL SELECT 'cex_cross lag', epoch_us(max(check_time)), 400 FROM cross_ticker_job
    UNION ALL SELECT 'cex_spot lag', epoch_us(max(check_time)), 400 FROM spot_ticker_job
    UNION ALL SELECT 'Top jetton datamart lag', epoch_us(max(build_time)), 1800
        FROM earlier_builds WHERE mart = 'top_jettons'
    UNION ALL SELECT 'Last DEX swap time', epoch_us(max(swap_time)), 3600 FROM dex_swaps
    UNION ALL SELECT 'Last block from blockchain', max(utime) * 1000000, 60 FROM chain_transactions
    UNION ALL SELECT 'Jetton operations', max(utime) * 1000000, 1800 FROM jetton_operations
), measures (name, measured, max_allowed) AS (
    SELECT name, round((epoch_us(TIMESTAMP '2024-01-31') - newest) / 1e6)::BIGINT,
        max_allowed::BIGINT
    FROM feeds
    UNION ALL SELECT 'Parse queue size', count(*), 3000 FROM chain_messages WHERE parse_pending
    UNION ALL SELECT 'Unparsed accounts size', count(*) - count(last_check_time), 200
        FROM chain_accounts
)
SELECT *, measured > max_allowed AS breached FROM measures
