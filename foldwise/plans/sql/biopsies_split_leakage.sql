-- Score vectors shared between the 80% and 20% sides of valid biopsies.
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
sides AS (
    SELECT [clump_thickness::double, cell_size_uniformity::double, cell_shape_uniformity::double, marginal_adhesion::double, single_epi_cell_size::double, bare_nuclei::double, bland_chromatin::double, normal_nucleoli::double, mitoses::double] AS v, class, ('0x' || substr(md5('split:' || 42 || ':' || biopsy_id::varchar), 1, 8))::bigint % 100 < 80 AS is_train FROM valid
),
per_vector AS (
    SELECT v, sum(CASE WHEN is_train THEN 1 ELSE 0 END) AS n_tr, sum(CASE WHEN is_train THEN 0 ELSE 1 END) AS n_te,
           count(DISTINCT class) AS n_cls
    FROM sides GROUP BY v
)
SELECT sum(n_tr)::bigint AS n_train, sum(n_te)::bigint AS n_test,
       count(*) FILTER (WHERE n_tr > 0 AND n_te > 0)::bigint AS shared_vectors,
       coalesce(sum(n_te) FILTER (WHERE n_tr > 0), 0)::bigint AS test_seen,
       count(*) FILTER (WHERE n_cls > 1)::bigint AS conflicting_vectors
FROM per_vector
