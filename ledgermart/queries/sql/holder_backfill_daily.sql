-- Each token's holders at the end of each of the last 30 days.
SELECT b.jetton_master AS token, d.balance_date, count(DISTINCT b.owner) AS holders
FROM jetton_balances b, (SELECT DATE '2024-01-01' + range::INT AS balance_date FROM range(30)) d
WHERE b.owner IS NOT NULL AND b.jetton_master IS NOT NULL
    AND b.balance_newest > (
        SELECT coalesce(sum(m.delta), 0) FROM wallet_movements m
        WHERE m.wallet_address = b.wallet_address AND m.moved_at::DATE > d.balance_date
    )
GROUP BY ALL
