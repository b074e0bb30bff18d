-- The pool alerts of every build but the first.
SELECT * EXCLUDE (has_previous, is_newest) FROM pool_alerts_by_build WHERE has_previous
