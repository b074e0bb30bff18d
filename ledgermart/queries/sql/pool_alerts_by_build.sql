-- The pool alerts of every build against the one before it, if there is one.
WITH numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY build_time) AS n FROM addressed_builds WHERE mart = 'tvl'
), compared AS (
    SELECT coalesce(b.n, a.n + 1) AS n, if(b.n IS NULL, a, b) AS shown,
        a.n IS NULL AS appeared, b.n IS NULL AS vanished, a.tvl_ton AS was, b.tvl_ton AS became,
        if(became > 0, round(100 * (became - was)::DOUBLE / became), 0)::HUGEINT AS percent
    FROM numbered a
    FULL JOIN numbered b ON b.n = a.n + 1 AND b.address = a.address
)
SELECT n > 1 AS has_previous, n = max_n AS is_newest, build_time, shown.address AS address, CASE
        WHEN appeared THEN 'new pool'
        WHEN vanished THEN 'missing pool'
        ELSE concat('delta ', percent, '%: ', was, ' => ', became)
    END AS type, shown.platform AS platform, shown.symbol_a AS symbol_a,
    shown.symbol_b AS symbol_b, shown.tvl_ton AS tvl_ton
FROM compared
JOIN (SELECT DISTINCT n, build_time, max(n) OVER () AS max_n FROM numbered) USING (n)
WHERE appeared OR vanished
    OR (abs(became - was) > 2 AND abs(percent) >= 10 AND greatest(was, became) > 1000)
