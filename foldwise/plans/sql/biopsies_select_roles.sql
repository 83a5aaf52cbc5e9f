-- Key, the nine scores in task order and the class as label_value, all raw rows.
SELECT biopsy_id, clump_thickness, cell_size_uniformity, cell_shape_uniformity, marginal_adhesion, single_epi_cell_size, bare_nuclei, bland_chromatin, normal_nucleoli, mitoses, class AS label_value FROM biopsies
