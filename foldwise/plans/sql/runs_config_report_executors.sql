-- Runtime and score per executor shape.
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
SELECT c.dataset, c.model, c.protocol, c.metric, c.setting_id, s.executor_instances || ' instances x ' || s.executor_cores || ' cores' AS config_label,
       count(*)::bigint AS n_runs, avg(c.seconds) AS mean_seconds, avg(c.value) AS mean_value
FROM clean c JOIN sweep_settings s ON s.setting_id = c.setting_id AND s.axis = 'executors'
GROUP BY c.dataset, c.model, c.protocol, c.metric, c.setting_id, config_label
