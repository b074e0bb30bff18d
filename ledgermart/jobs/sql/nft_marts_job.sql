-- Each item's owner and asking price, less the items whose last transfers disagree.
SELECT * FROM nft_owner_candidates
QUALIFY count(*) OVER (PARTITION BY address) = 1
