-- The last parsed state of every token.
SELECT * FROM jetton_master QUALIFY state_id = max(state_id) OVER (PARTITION BY address)
