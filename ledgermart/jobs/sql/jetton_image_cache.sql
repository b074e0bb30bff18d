-- Where each token's picture comes from, with embedded ones decoded.
WITH classified AS (
    SELECT *, regexp_replace(image_data, '[\r\n]', '', 'g') AS encoded,
        regexp_matches(image, '^[iI][pP][fF][sS]://') AS on_ipfs, CASE
            WHEN image_data <> '' THEN if(regexp_full_match(
                encoded, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?'
            ), 'embedded', 'invalid')
            WHEN on_ipfs THEN if(regexp_full_match(image[8:], '[^/]+'), 'url', 'invalid')
            WHEN image <> '' THEN 'url'
            ELSE 'missing'
        END AS kind
    FROM current_tokens
)
SELECT address, sha256(address) AS cache_key, kind,
    from_base64(if(kind = 'embedded', encoded, NULL)) AS content, CASE
        WHEN starts_with(hex(content), '89504E47') THEN 'image/png'
        WHEN starts_with(hex(content), 'FFD8FF') THEN 'image/jpeg'
        WHEN starts_with(hex(content), hex('GIF8')) THEN 'image/gif'
        WHEN starts_with(hex(content), hex('<svg')) THEN 'image/svg+xml'
        WHEN kind = 'embedded' THEN 'application/octet-stream'
    END AS media_type,
    if(kind = 'url', if(on_ipfs, 'https://gateway.example/ipfs/' || image[8:], image), NULL) AS url
FROM classified
