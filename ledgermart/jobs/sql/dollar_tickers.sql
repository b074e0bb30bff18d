-- The first usable answer per poll and pair of the two exchanges that quote in dollars.
SELECT source, fetch_time, request, figures[1] AS dollars, figures[2] AS dollar_volume
FROM (
    SELECT *, list_transform(
        if(source = 'cex_cross',
            json_extract_string(doc, ['$.lastPrice', '$.quoteVolume']),
            json_extract_string(doc, ['$[0].last', '$[0].quote_volume'])),
        lambda text: if(
            regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND isfinite(try_cast(text AS DOUBLE)),
            try_cast(text AS DOUBLE), NULL)
    ) AS figures
    FROM json_answers
    WHERE source IN ('cex_cross', 'cex_spot')
)
WHERE dollars IS NOT NULL
    AND (dollar_volume IS NOT NULL OR (source = 'cex_cross' AND request = 'TONUSDT'))
QUALIFY response_id = min(response_id) OVER (PARTITION BY source, fetch_time, request)
