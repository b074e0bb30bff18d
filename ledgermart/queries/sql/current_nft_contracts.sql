-- The last parsed state of every item and sale contract.
SELECT * FROM nft_contracts QUALIFY state_id = max(state_id) OVER (PARTITION BY kind, address)
