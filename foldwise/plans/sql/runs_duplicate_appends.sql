-- Records appended more than once.
SELECT run_id, any_value(app_id) AS app_id, count(*)::bigint AS n_appends
FROM eval_runs GROUP BY run_id HAVING count(*) > 1
