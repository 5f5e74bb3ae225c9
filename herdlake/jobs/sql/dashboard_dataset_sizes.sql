-- The rows of each published dashboard dataset.
SELECT *
FROM (VALUES
    ('coverage_measure_cube', (SELECT count(*) FROM coverage_measure_cube)),
    ('disease_measure_cube', (SELECT count(*) FROM disease_measure_cube)),
    ('yoy_coverage_change', (SELECT count(*) FROM yoy_coverage_change)),
    ('overview_kpis', (SELECT count(*) FROM overview_kpis)),
    ('coverage_map', (SELECT count(*) FROM coverage_map)),
    ('burden_combo', (SELECT count(*) FROM burden_combo)),
    ('burden_scatter', (SELECT count(*) FROM burden_scatter)),
    ('burden_table', (SELECT count(*) FROM burden_table)),
    ('regions_vs_goal', (SELECT count(*) FROM regions_vs_goal)),
    ('allocation_targets', (SELECT count(*) FROM allocation_targets)),
    ('dropoff_by_country', (SELECT count(*) FROM dropoff_by_country)),
    ('adoption_by_region', (SELECT count(*) FROM adoption_by_region)),
    ('schedule_detail', (SELECT count(*) FROM schedule_detail)),
    ('priority_comparison', (SELECT count(*) FROM priority_comparison)),
    ('above_median_despite_coverage', (SELECT count(*) FROM above_median_despite_coverage)),
    ('target_covered_by_antigen', (SELECT count(*) FROM target_covered_by_antigen))
) AS sizes (dataset, n_rows)
