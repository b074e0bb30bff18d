-- Runs of transfers that leave an item with the same owner.
WITH moves AS (
    SELECT DISTINCT nft_item AS address, created_lt, msg_id, utime,
        coalesce(sale.owner, new_owner) AS owner
    FROM nft_transfers
    LEFT JOIN current_nft_contracts sale ON sale.kind = 'sale' AND sale.address = new_owner
    WHERE successful AND new_owner IS NOT NULL
), marked AS (
    SELECT *, owner IS DISTINCT FROM
        lag(owner) OVER (PARTITION BY address ORDER BY created_lt, msg_id) AS opens
    FROM moves
), periods AS (
    SELECT address, period_no, owner,
        make_timestamp(first(utime ORDER BY created_lt, msg_id) * 1000000) AS valid_from,
        count(*) AS transfers
    FROM (
        SELECT *, count(*) FILTER (opens)
            OVER (PARTITION BY address ORDER BY created_lt, msg_id) AS period_no
        FROM marked
    )
    GROUP BY ALL
)
SELECT * EXCLUDE (transfers),
    lead(valid_from) OVER (PARTITION BY address ORDER BY period_no) AS valid_to, transfers
FROM periods
