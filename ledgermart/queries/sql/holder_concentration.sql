-- How each token is spread over its owners.
WITH held AS (
    SELECT jetton_master AS token, owner, sum(balance_newest) AS holding
    FROM jetton_balances
    WHERE balance_newest > 0 AND owner IS NOT NULL AND jetton_master IS NOT NULL
    GROUP BY ALL
), ordered AS (
    SELECT *, row_number() OVER largest AS place, sum(holding) OVER largest AS so_far,
        sum(holding) OVER (PARTITION BY token) AS everything
    FROM held
    WINDOW largest AS (PARTITION BY token ORDER BY holding DESC, owner)
)
SELECT token, count(*) AS holders, sum(holding) AS total_held, arg_min(owner, place) AS top_owner,
    sum(holding / everything) FILTER (place <= 10) AS top_ten_share,
    min(place) FILTER (so_far > everything - so_far) AS majority_holders,
    sum((holding / everything) ** 2) AS squared_shares
FROM ordered
GROUP BY token
