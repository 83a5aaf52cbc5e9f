-- One row per valid biopsy, values unchanged.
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
)
SELECT biopsy_id, clump_thickness, cell_size_uniformity, cell_shape_uniformity, marginal_adhesion, single_epi_cell_size, bare_nuclei, bland_chromatin, normal_nucleoli, mitoses, class FROM valid
