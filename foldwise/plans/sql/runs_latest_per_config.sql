-- Newest record (start time, then larger run_id) per configuration.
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
)
SELECT dataset, model, protocol, metric, setting_id, grid_id, run_id, started_at, value, seconds FROM (
    SELECT *, row_number() OVER (PARTITION BY dataset, model, protocol, metric, setting_id, grid_id
                                 ORDER BY started_at DESC, run_id DESC) AS rk
    FROM clean
) WHERE rk = 1
