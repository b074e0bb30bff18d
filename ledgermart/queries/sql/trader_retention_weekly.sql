-- The traders of each weekly cohort who swapped in each later week.
WITH weeks AS (
    SELECT platform, swap_src_owner AS trader, date_trunc('week', swap_time)::DATE AS week,
        min(week) OVER (PARTITION BY platform, swap_src_owner) AS cohort_week
    FROM dex_swaps
    WHERE platform IS NOT NULL
), cohorts AS (
    SELECT platform, cohort_week, count(DISTINCT trader) AS members FROM weeks GROUP BY ALL
)
SELECT platform, cohort_week, (week - cohort_week) // 7 AS weeks_since,
    count(DISTINCT trader) AS active_traders, any_value(members) AS cohort_size,
    active_traders / cohort_size AS retention
FROM weeks
JOIN cohorts USING (platform, cohort_week)
GROUP BY platform, cohort_week, week
