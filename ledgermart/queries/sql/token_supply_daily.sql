-- Mints and burns per token and day, with their running balance.
SELECT *, sum(minted - burnt) OVER (PARTITION BY token ORDER BY event_date) AS net_supply
FROM (
    SELECT jetton_master AS token, make_timestamp(utime * 1000000)::DATE AS event_date,
        sum(if(kind = 'mint', amount, 0)) AS minted, sum(if(kind = 'burn', amount, 0)) AS burnt
    FROM (SELECT DISTINCT * FROM jetton_operations)
    JOIN wallet_tokens USING (wallet)
    WHERE successful AND kind IN ('mint', 'burn')
    GROUP BY ALL
)
