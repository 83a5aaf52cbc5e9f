-- True against predicted class counts for every run and fold of the flowers naive Bayes CV.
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
dict AS (
    SELECT variety AS value, (row_number() OVER (ORDER BY count(*) DESC, variety) - 1)::double AS label,
           count(*)::bigint AS n
    FROM valid GROUP BY variety
),
runs AS (SELECT r AS run, 42 + r AS seed FROM range(5) t(r)),
data AS (
    SELECT r.run, v.flower_id AS k, d.label, v.sepallength::double AS x0, v.sepalwidth::double AS x1, v.petallength::double AS x2, v.petalwidth::double AS x3,
           (('0x' || substr(md5('fold:' || r.seed || ':' || v.flower_id::varchar), 1, 8))::bigint % 10)::int AS fold
    FROM valid v JOIN dict d ON v.variety = d.value CROSS JOIN runs r
),
folds AS (SELECT DISTINCT run, fold FROM data),
stats AS (
    SELECT f.run, f.fold, d.label, count(*) AS n, sum(x0) AS s0, sum(x1) AS s1, sum(x2) AS s2, sum(x3) AS s3
    FROM folds f JOIN data d ON d.run = f.run AND d.fold <> f.fold
    GROUP BY f.run, f.fold, d.label
),
model AS (
    SELECT run, fold, label,
           ln((n + 1.0) / (sum(n) OVER (PARTITION BY run, fold) + count(*) OVER (PARTITION BY run, fold))) AS pi,
           ln((s0 + 1.0) / (s0 + s1 + s2 + s3 + 4.0)) AS t0,
           ln((s1 + 1.0) / (s0 + s1 + s2 + s3 + 4.0)) AS t1,
           ln((s2 + 1.0) / (s0 + s1 + s2 + s3 + 4.0)) AS t2,
           ln((s3 + 1.0) / (s0 + s1 + s2 + s3 + 4.0)) AS t3
    FROM stats
),
scored AS (
    SELECT d.run, d.fold, d.k, d.label, m.label AS cls, m.pi + d.x0 * m.t0 + d.x1 * m.t1 + d.x2 * m.t2 + d.x3 * m.t3 AS score
    FROM data d JOIN model m ON m.run = d.run AND m.fold = d.fold
),
pred AS (
    SELECT run, fold, k, label, cls AS prediction FROM (
        SELECT *, row_number() OVER (PARTITION BY run, fold, k ORDER BY score DESC, cls) AS rk FROM scored
    ) WHERE rk = 1
)
SELECT run::int AS run, fold::int AS fold, label, prediction, count(*)::bigint AS n
FROM pred GROUP BY run, fold, label, prediction
