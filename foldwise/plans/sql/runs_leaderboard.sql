-- Models ranked per dataset and metric by mean non-null value (ties share a rank).
WITH clean AS (
    SELECT DISTINCT ON (run_id)
        run_id, app_id, dataset,
        CASE lower(replace(trim(model), '_', ''))
            WHEN 'naivebayes' THEN 'naive_bayes'
            WHEN 'randomforestclassifier' THEN 'random_forest_classifier'
            WHEN 'randomforestregressor' THEN 'random_forest_regressor'
            WHEN 'mlp' THEN 'mlp'
            ELSE trim(model)
        END AS model,
        protocol, metric, value, seconds, master, partitions, default_parallelism, executor_instances,
        executor_cores, setting_id, grid_id, started_at
    FROM eval_runs
),
per_model AS (
    SELECT dataset, metric, model, count(*)::bigint AS n_runs, avg(value) AS mean_value, max(value) AS best_value
    FROM clean WHERE value IS NOT NULL GROUP BY dataset, metric, model
)
SELECT dataset, metric, model, n_runs, mean_value, best_value,
       (rank() OVER (PARTITION BY dataset, metric ORDER BY mean_value DESC))::int AS rank
FROM per_model
