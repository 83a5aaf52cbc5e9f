-- Naive Bayes smoothing chosen by ten-fold CV (fold seed 42) on the 80% side (split seed 42);
-- the choice (highest CV accuracy, ties to the lower grid id) scored on the 20% side.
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
data AS (
    SELECT v.flower_id AS k, d.label, v.sepallength::double AS x0, v.sepalwidth::double AS x1, v.petallength::double AS x2, v.petalwidth::double AS x3,
           ('0x' || substr(md5('split:' || 42 || ':' || v.flower_id::varchar), 1, 8))::bigint % 100 < 80 AS is_train,
           (('0x' || substr(md5('fold:' || 42 || ':' || v.flower_id::varchar), 1, 8))::bigint % 10)::int AS fold
    FROM valid v JOIN dict d ON v.variety = d.value
),
cand AS (SELECT grid_id, smoothing FROM param_grid WHERE model = 'naive_bayes'),
folds AS (SELECT DISTINCT fold FROM data WHERE is_train UNION ALL SELECT -1),
stats AS (
    SELECT f.fold, d.label, count(*) AS n, sum(x0) AS s0, sum(x1) AS s1, sum(x2) AS s2, sum(x3) AS s3
    FROM folds f JOIN data d ON d.is_train AND (f.fold = -1 OR d.fold <> f.fold)
    GROUP BY f.fold, d.label
),
model AS (
    SELECT c.grid_id, s.fold, s.label,
           ln((s.n + c.smoothing) / (sum(s.n) OVER (PARTITION BY c.grid_id, s.fold)
               + count(*) OVER (PARTITION BY c.grid_id, s.fold) * c.smoothing)) AS pi,
           ln((s0 + c.smoothing) / (s0 + s1 + s2 + s3 + 4 * c.smoothing)) AS t0,
           ln((s1 + c.smoothing) / (s0 + s1 + s2 + s3 + 4 * c.smoothing)) AS t1,
           ln((s2 + c.smoothing) / (s0 + s1 + s2 + s3 + 4 * c.smoothing)) AS t2,
           ln((s3 + c.smoothing) / (s0 + s1 + s2 + s3 + 4 * c.smoothing)) AS t3
    FROM stats s CROSS JOIN cand c
),
scored AS (
    SELECT m.grid_id, m.fold, d.k, d.label, m.label AS cls, m.pi + d.x0 * m.t0 + d.x1 * m.t1 + d.x2 * m.t2 + d.x3 * m.t3 AS score
    FROM data d JOIN model m ON (d.is_train AND m.fold = d.fold) OR (NOT d.is_train AND m.fold = -1)
),
pred AS (
    SELECT grid_id, fold, k, label, cls AS prediction FROM (
        SELECT *, row_number() OVER (PARTITION BY grid_id, fold, k ORDER BY score DESC, cls) AS rk FROM scored
    ) WHERE rk = 1
),
acc AS (
    SELECT grid_id, fold, avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS a FROM pred GROUP BY grid_id, fold
),
cv AS (SELECT grid_id, avg(a) AS cv_accuracy FROM acc WHERE fold >= 0 GROUP BY grid_id),
best AS (SELECT grid_id FROM cv ORDER BY round(cv_accuracy, 12) DESC, grid_id LIMIT 1)
SELECT c.grid_id::int AS grid_id, c.smoothing, cv.cv_accuracy, c.grid_id = b.grid_id AS chosen,
       CASE WHEN c.grid_id = b.grid_id THEN t.a END AS test_accuracy
FROM cand c JOIN cv USING (grid_id) CROSS JOIN best b
LEFT JOIN acc t ON t.grid_id = c.grid_id AND t.fold = -1
