-- Naive Bayes (smoothing 1) fitted to all valid flowers: priors and weights per class and feature.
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
stats AS (
    SELECT d.value, d.label, count(*) AS n, sum(v.sepallength) AS s_sepallength, sum(v.sepalwidth) AS s_sepalwidth, sum(v.petallength) AS s_petallength, sum(v.petalwidth) AS s_petalwidth
    FROM valid v JOIN dict d ON v.variety = d.value GROUP BY d.value, d.label
),
model AS (
    SELECT value, label, ln((n + 1.0) / (sum(n) OVER () + count(*) OVER ())) AS pi, s_sepallength + s_sepalwidth + s_petallength + s_petalwidth AS s_total, *
    FROM stats
)
SELECT m.value, m.label, f.feature, m.pi,
       ln((CASE f.feature WHEN 'sepallength' THEN m.s_sepallength WHEN 'sepalwidth' THEN m.s_sepalwidth WHEN 'petallength' THEN m.s_petallength WHEN 'petalwidth' THEN m.s_petalwidth END + 1.0) / (m.s_total + 4.0)) AS theta
FROM model m CROSS JOIN (VALUES ('sepallength'), ('sepalwidth'), ('petallength'), ('petalwidth')) f(feature)
