-- The named entries of the pair lists that the exchange reported as successful.
SELECT *, entry ->> 'name' AS pair_name
FROM (
    SELECT response_id, fetch_time, unnest(json_extract(doc, '$.data[*]')) AS entry,
        generate_subscripts(json_extract(doc, '$.data[*]'), 1) AS position
    FROM json_answers
    WHERE source = 'cex_pairs' AND json_extract(doc, '$.success')::VARCHAR = 'true'
)
WHERE json_type(entry, '$.name') = 'VARCHAR'
