-- Pool reserves from the first usable answer of each getter.
WITH typed AS (
    SELECT a.response_id, a.request, s.address,
        make_timestamp(s.check_time * 1000000) AS last_update_time,
        json_extract(doc, '$.result[*]') AS elements,
        [if(regexp_full_match(e::VARCHAR, '-?\d+'), e::VARCHAR, NULL)::DECIMAL(38, 0)
            FOR e IN elements] AS number,
        [if(json_type(e) = 'VARCHAR', e ->> '$', NULL) FOR e IN elements] AS word
    FROM json_answers a
    JOIN account_state s USING (state_id)
    WHERE a.source = 'executor'
), first_usable AS (
    SELECT * FROM typed
    WHERE CASE request
        WHEN 'get_pool_data' THEN
            len(elements) = 10 AND list_count(number[1:2]) + list_count(word[3:4]) = 4
        WHEN 'get_token_roots' THEN len(elements) = 3 AND list_count(word[1:2]) = 2
        WHEN 'get_balances' THEN len(elements) = 3 AND list_count(number[2:3]) = 2
    END
    QUALIFY response_id = min(response_id) OVER (PARTITION BY address, last_update_time, request)
)
SELECT 'dex_alder' AS platform, address, last_update_time, word[3] AS jetton_a,
    word[4] AS jetton_b, number[1] AS balance_a, number[2] AS balance_b
FROM first_usable
WHERE request = 'get_pool_data'
UNION ALL
SELECT 'dex_birch', address, last_update_time, r.word[1], r.word[2], b.number[2], b.number[3]
FROM first_usable r
JOIN first_usable b USING (address, last_update_time)
WHERE r.request = 'get_token_roots' AND b.request = 'get_balances'
