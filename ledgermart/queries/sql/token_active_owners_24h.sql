-- The owners who sent or received each token in the last day.
SELECT token, count(DISTINCT party) AS active_owners_24
FROM (
    SELECT jetton_master AS token, unnest([source_owner, destination_owner]) AS party
    FROM token_transfers
    WHERE transfer_time > TIMESTAMP '2024-01-30'
)
GROUP BY token
