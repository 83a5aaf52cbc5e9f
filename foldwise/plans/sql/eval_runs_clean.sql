-- The run log with one row per run_id and one spelling per model.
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
SELECT * FROM clean
