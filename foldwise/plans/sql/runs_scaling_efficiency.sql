-- Speed-up and efficiency of each executor shape against 2 instances x 2 cores.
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
    SELECT c.dataset, c.model, c.protocol, c.setting_id, (s.executor_instances * s.executor_cores)::int AS cores,
           s.executor_instances = 2 AND s.executor_cores = 2 AS is_base, avg(c.seconds) AS mean_seconds
    FROM clean c JOIN sweep_settings s ON s.setting_id = c.setting_id AND s.axis = 'executors'
    GROUP BY ALL
),
with_base AS (
    SELECT *, avg(CASE WHEN is_base THEN mean_seconds END) OVER (PARTITION BY dataset, model, protocol) AS base_seconds
    FROM per_setting
)
SELECT dataset, model, protocol, setting_id, cores, mean_seconds,
       base_seconds / mean_seconds AS speedup,
       base_seconds / mean_seconds / (cores / 4.0) AS efficiency
FROM with_base
