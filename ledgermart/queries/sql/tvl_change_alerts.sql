-- The pool alerts of the newest build.
SELECT * EXCLUDE (has_previous, is_newest, build_time) FROM pool_alerts_by_build WHERE is_newest
