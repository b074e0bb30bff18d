-- The names in the pair lists that the registry lacks.
SELECT e.pair_name, min(fetch_time) AS first_seen, max(fetch_time) AS last_seen,
    count(DISTINCT fetch_time) AS polls
FROM pair_list_entries e
ANTI JOIN listed_pairs r ON r.platform = 'cex_pairs' AND r.pair_name = e.pair_name
GROUP BY ALL
