-- Naive Bayes (smoothing 1) on valid flowers, 90/10 split by key hash (seed 42).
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
           ('0x' || substr(md5('split:' || 42 || ':' || v.flower_id::varchar), 1, 8))::bigint % 100 < 90 AS is_train
    FROM valid v JOIN dict d ON v.variety = d.value
),
stats AS (SELECT label, count(*) AS n, sum(x0) AS s0, sum(x1) AS s1, sum(x2) AS s2, sum(x3) AS s3 FROM data WHERE is_train GROUP BY label),
model AS (
    SELECT label, ln((n + 1.0) / (sum(n) OVER () + count(*) OVER ())) AS pi,
           ln((s0 + 1.0) / (s0 + s1 + s2 + s3 + 4.0)) AS t0,
           ln((s1 + 1.0) / (s0 + s1 + s2 + s3 + 4.0)) AS t1,
           ln((s2 + 1.0) / (s0 + s1 + s2 + s3 + 4.0)) AS t2,
           ln((s3 + 1.0) / (s0 + s1 + s2 + s3 + 4.0)) AS t3
    FROM stats
),
scored AS (
    SELECT d.k, d.label, m.label AS cls, m.pi + d.x0 * m.t0 + d.x1 * m.t1 + d.x2 * m.t2 + d.x3 * m.t3 AS score
    FROM data d JOIN model m ON NOT d.is_train
),
pred AS (
    SELECT k, label, cls AS prediction FROM (
        SELECT *, row_number() OVER (PARTITION BY k ORDER BY score DESC, cls) AS rk FROM scored
    ) WHERE rk = 1
),
per_class AS (
    SELECT c.cls,
           sum(CASE WHEN p.label = c.cls THEN 1 ELSE 0 END) AS support,
           sum(CASE WHEN p.label = c.cls AND p.prediction = c.cls THEN 1 ELSE 0 END) AS tp,
           sum(CASE WHEN p.prediction = c.cls THEN 1 ELSE 0 END) AS predicted
    FROM pred p CROSS JOIN (SELECT label AS cls FROM dict) c GROUP BY c.cls
)
SELECT
    (SELECT count(*) FROM data WHERE is_train)::bigint AS n_train,
    (SELECT count(*) FROM pred)::bigint AS n_test,
    (SELECT avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) FROM pred) AS accuracy,
    (SELECT sum(support * CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END) / sum(support) FROM per_class)
        AS weighted_precision
