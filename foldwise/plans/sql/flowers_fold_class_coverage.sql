-- Varieties on each side of every run (seeds 42..46) and fold.
WITH valid AS (
    SELECT DISTINCT ON (flower_id)
        flower_id, sepallength, sepalwidth, petallength, petalwidth,
        upper(substr(lower(trim(variety)), 1, 1)) || substr(lower(trim(variety)), 2) AS variety
    FROM flowers
    WHERE CASE
        WHEN sepallength IS NULL OR sepalwidth IS NULL OR petallength IS NULL OR petalwidth IS NULL THEN 'null_measurement'
        WHEN isnan(sepallength) OR isnan(sepalwidth) OR isnan(petallength) OR isnan(petalwidth) THEN 'nan_measurement'
        WHEN sepallength < 0 OR sepalwidth < 0 OR petallength < 0 OR petalwidth < 0 THEN 'negative_measurement'
        WHEN variety IS NULL THEN 'missing_variety'
        WHEN lower(trim(variety)) NOT IN ('setosa', 'versicolor', 'virginica') THEN 'unknown_variety'
        ELSE 'valid'
    END = 'valid'
),
totals AS (SELECT variety, count(*) AS n FROM valid GROUP BY variety),
runs AS (SELECT r AS run, 42 + r AS seed FROM range(5) t(r)),
tested AS (
    SELECT r.run, (('0x' || substr(md5('fold:' || r.seed || ':' || v.flower_id::varchar), 1, 8))::bigint % 10)::int AS fold, v.variety, count(*) AS n_test
    FROM valid v CROSS JOIN runs r GROUP BY ALL
),
grid AS (SELECT t.variety, t.n, r.run, f.i AS fold FROM totals t CROSS JOIN runs r CROSS JOIN range(10) f(i))
SELECT g.run::int AS run, g.fold::int AS fold, g.variety,
       (g.n - coalesce(x.n_test, 0))::bigint AS n_train, coalesce(x.n_test, 0)::bigint AS n_test,
       g.n - coalesce(x.n_test, 0) = 0 AS missing_in_train
FROM grid g LEFT JOIN tested x ON x.run = g.run AND x.fold = g.fold AND x.variety = g.variety
