-- Naive Bayes (smoothing 1) on valid biopsies, 90/10 split by key hash (seed 42).
WITH valid AS (
    SELECT DISTINCT ON (biopsy_id) *
    FROM biopsies
    WHERE CASE
        WHEN clump_thickness IS NULL OR cell_size_uniformity IS NULL OR cell_shape_uniformity IS NULL OR marginal_adhesion IS NULL OR single_epi_cell_size IS NULL OR bare_nuclei IS NULL OR bland_chromatin IS NULL OR normal_nucleoli IS NULL OR mitoses IS NULL THEN 'null_score'
        WHEN clump_thickness < 0 OR isnan(clump_thickness::double) OR cell_size_uniformity < 0 OR isnan(cell_size_uniformity::double) OR cell_shape_uniformity < 0 OR isnan(cell_shape_uniformity::double) OR marginal_adhesion < 0 OR isnan(marginal_adhesion::double) OR single_epi_cell_size < 0 OR isnan(single_epi_cell_size::double) OR bare_nuclei < 0 OR isnan(bare_nuclei::double) OR bland_chromatin < 0 OR isnan(bland_chromatin::double) OR normal_nucleoli < 0 OR isnan(normal_nucleoli::double) OR mitoses < 0 OR isnan(mitoses::double) THEN 'negative_score'
        WHEN class IS NULL THEN 'missing_class'
        WHEN class NOT IN (0, 1) THEN 'unknown_class'
        ELSE 'valid'
    END = 'valid'
),
dict AS (
    SELECT class::varchar AS value, (row_number() OVER (ORDER BY count(*) DESC, class::varchar) - 1)::double AS label,
           count(*)::bigint AS n
    FROM valid GROUP BY class::varchar
),
data AS (
    SELECT v.biopsy_id AS k, d.label, v.clump_thickness::double AS x0, v.cell_size_uniformity::double AS x1, v.cell_shape_uniformity::double AS x2, v.marginal_adhesion::double AS x3, v.single_epi_cell_size::double AS x4, v.bare_nuclei::double AS x5, v.bland_chromatin::double AS x6, v.normal_nucleoli::double AS x7, v.mitoses::double AS x8,
           ('0x' || substr(md5('split:' || 42 || ':' || v.biopsy_id::varchar), 1, 8))::bigint % 100 < 90 AS is_train
    FROM valid v JOIN dict d ON v.class::varchar = d.value
),
stats AS (SELECT label, count(*) AS n, sum(x0) AS s0, sum(x1) AS s1, sum(x2) AS s2, sum(x3) AS s3, sum(x4) AS s4, sum(x5) AS s5, sum(x6) AS s6, sum(x7) AS s7, sum(x8) AS s8 FROM data WHERE is_train GROUP BY label),
model AS (
    SELECT label, ln((n + 1.0) / (sum(n) OVER () + count(*) OVER ())) AS pi,
           ln((s0 + 1.0) / (s0 + s1 + s2 + s3 + s4 + s5 + s6 + s7 + s8 + 9.0)) AS t0,
           ln((s1 + 1.0) / (s0 + s1 + s2 + s3 + s4 + s5 + s6 + s7 + s8 + 9.0)) AS t1,
           ln((s2 + 1.0) / (s0 + s1 + s2 + s3 + s4 + s5 + s6 + s7 + s8 + 9.0)) AS t2,
           ln((s3 + 1.0) / (s0 + s1 + s2 + s3 + s4 + s5 + s6 + s7 + s8 + 9.0)) AS t3,
           ln((s4 + 1.0) / (s0 + s1 + s2 + s3 + s4 + s5 + s6 + s7 + s8 + 9.0)) AS t4,
           ln((s5 + 1.0) / (s0 + s1 + s2 + s3 + s4 + s5 + s6 + s7 + s8 + 9.0)) AS t5,
           ln((s6 + 1.0) / (s0 + s1 + s2 + s3 + s4 + s5 + s6 + s7 + s8 + 9.0)) AS t6,
           ln((s7 + 1.0) / (s0 + s1 + s2 + s3 + s4 + s5 + s6 + s7 + s8 + 9.0)) AS t7,
           ln((s8 + 1.0) / (s0 + s1 + s2 + s3 + s4 + s5 + s6 + s7 + s8 + 9.0)) AS t8
    FROM stats
),
scored AS (
    SELECT d.k, d.label, m.label AS cls, m.pi + d.x0 * m.t0 + d.x1 * m.t1 + d.x2 * m.t2 + d.x3 * m.t3 + d.x4 * m.t4 + d.x5 * m.t5 + d.x6 * m.t6 + d.x7 * m.t7 + d.x8 * m.t8 AS score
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
