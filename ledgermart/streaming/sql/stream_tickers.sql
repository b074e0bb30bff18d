-- The quotes of all three exchanges.
SELECT 'cex_pairs' AS platform, * FROM pairs_ticker_job
UNION ALL SELECT 'cex_cross', * FROM cross_ticker_job
UNION ALL SELECT 'cex_spot', * FROM spot_ticker_job
