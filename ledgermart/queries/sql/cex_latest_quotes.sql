-- Each exchange's newest poll that gave quotes.
SELECT * FROM stream_tickers QUALIFY check_time = max(check_time) OVER (PARTITION BY platform)
