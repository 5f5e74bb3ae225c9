-- The rows of each dataset of the exploration report.
SELECT *
FROM (VALUES
    ('preview_sheets', (SELECT count(*) FROM sheet_preview)),
    ('profile_shape', (SELECT count(*) FROM sheet_shapes)),
    ('profile_columns', (SELECT count(*) FROM column_profiles)),
    ('profile_missing_map', (SELECT count(*) FROM missing_map)),
    ('describe_numeric', (SELECT count(*) FROM number_summaries)),
    ('describe_categorical', (SELECT count(*) FROM text_summaries)),
    ('coverage_trend', (SELECT count(*) FROM coverage_trend)),
    ('coverage_incidence_trend', (SELECT count(*) FROM coverage_incidence_trend)),
    ('yearly_correlation', (SELECT count(*) FROM yearly_correlation)),
    ('dropoff_by_region', (SELECT count(*) FROM dropoff_by_region)),
    ('worst_dropoff', (SELECT count(*) FROM worst_dropoff)),
    ('region_ranking', (SELECT count(*) FROM region_ranking)),
    ('lowest_coverage_countries', (SELECT count(*) FROM lowest_coverage_countries)),
    ('adoption_curve', (SELECT count(*) FROM adoption_curve)),
    ('target_covered_extremes', (SELECT count(*) FROM target_covered_extremes)),
    ('case_trend', (SELECT count(*) FROM case_trend)),
    ('country_year_correlation', (SELECT count(*) FROM country_year_correlation)),
    ('methodology_spread', (SELECT count(*) FROM methodology_spread)),
    ('top_burden_countries', (SELECT count(*) FROM top_burden_countries)),
    ('indicator_panel', (SELECT count(*) FROM indicator_panel)),
    ('indicator_correlations', (SELECT count(*) FROM indicator_correlations)),
    ('indicator_sample', (SELECT least(count(*), 1500) FROM indicator_panel)),
    ('indicator_densities', (SELECT count(*) FROM indicator_densities))
) AS sizes (dataset, n_rows)
