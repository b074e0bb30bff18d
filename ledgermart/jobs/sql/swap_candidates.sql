-- All distinct swaps, also where one message gives several.
SELECT *
FROM (
    SELECT * EXCLUDE (out_msg_id) FROM routed_swaps
    UNION SELECT * FROM direct_sell_swaps
    UNION SELECT * FROM direct_buy_swaps
)
