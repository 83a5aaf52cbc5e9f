-- Spread of the mean score across partition counts.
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
per_setting AS (
    SELECT c.dataset, c.model, c.protocol, c.metric, c.setting_id, avg(c.value) AS mean_value
    FROM clean c JOIN sweep_settings s ON s.setting_id = c.setting_id AND s.axis = 'partitions'
    WHERE c.value IS NOT NULL
    GROUP BY ALL
)
SELECT dataset, model, protocol, metric, count(*)::bigint AS n_settings, min(mean_value) AS min_mean,
       max(mean_value) AS max_mean, max(mean_value) - min(mean_value) AS spread
FROM per_setting GROUP BY dataset, model, protocol, metric
