-- The history's last row for each token or pool in each build.
SELECT * REPLACE (timezone('UTC', build_time) AS build_time)
FROM earlier_builds
WHERE address IS NOT NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY mart, build_time, address)
